"""Chat records of many layouts turned into one list of turns, then into marked-up training text.

A record's layout is recognised by its fingerprint: a hash over the nested field
paths of the record, leaf types left out.  The fingerprint selects a declarative
``Layout`` that says where roles and texts lie.  The template marks every turn
and escapes control strings inside texts, so formatted text can be read back
into exactly the same turns.

Defined results for odd input: a null text or role counts as empty; a record of
an unknown layout, or one that is not valid JSON, gives null turns with its
fingerprint still shown; a record without turns gives an empty text.  Results
are column expressions, so no name of the input can clash.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``shape`` lists the nested fields in alphabetical order, ``*`` for a leaf.
    Either ``items`` names an array whose elements hold ``role`` and ``text``
    fields, or ``fixed`` gives (role, field names) per turn; the non-empty
    fields of a turn are joined by a line break, and an empty turn is left out.
    """

    shape: str
    items: str = ""
    role: str = ""
    text: str = ""
    fixed: tuple[tuple[str, tuple[str, ...]], ...] = ()


LAYOUTS = (
    Layout("OBJECT<turns: ARRAY<OBJECT<role: *, text: *>>>", "turns", "role", "text"),
    Layout("OBJECT<messages: ARRAY<OBJECT<content: *, role: *>>>", "messages", "role", "content"),
    Layout("OBJECT<conversations: ARRAY<OBJECT<from: *, value: *>>>", "conversations", "from", "value"),
    Layout("OBJECT<input: *, instruction: *, output: *>",
           fixed=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("OBJECT<instruction: *, output: *>", fixed=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("OBJECT<completion: *, prompt: *>", fixed=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("OBJECT<prompt: *, response: *>", fixed=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("OBJECT<prompt: *, response: *, system: *>",
           fixed=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
)

# Names that other layouts use for the canonical roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Template:
    """Markers around a turn, and further control strings that texts must not contain."""

    start: str = "<|turn|>"
    middle: str = "<|text|>"
    end: str = "<|end|>"
    control: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def _after_first(self) -> str:
        """Pattern: just behind a control string's first character, escapes in between or not."""
        rests: dict[str, list[str]] = {}
        for s in (self.start, self.middle, self.end, *self.control):
            rests.setdefault(s[0], []).append(_quoted(s[1:]))
        return "|".join(rf"(?<={_quoted(c)})@(?=\\*(?:{'|'.join(r)}))" for c, r in rests.items())

    def escaped(self, text: Column) -> Column:
        """A backslash goes in behind the first character of every control string."""
        return F.regexp_replace(text, self._after_first().replace("@", ""), r"\\")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._after_first().replace("@", r"\\"), "")


def _quoted(s: str) -> str:
    return re.sub(r"([^\w\s@])", r"\\\1", s)


def fingerprint_of(shape: Column) -> Column:
    return F.sha2(shape, 256)


def _shape(record: Column) -> Column:
    """The record's nested fields with every leaf as ``*``."""
    leaf = r"(VOID|STRING|BIGINT|DOUBLE|FLOAT|BOOLEAN|DATE|TIMESTAMP(_NTZ)?|BINARY|UUID|VARIANT|DECIMAL\(\d+,\s?\d+\))"
    return F.regexp_replace(F.schema_of_variant(record), rf"(?<=: |^|ARRAY<){leaf}(?=[,>]|$)", "*")


def _layout_turns(record: Column, layout: Layout) -> Column:
    def text_at(path: str) -> Column:
        return F.coalesce(F.try_variant_get(record, f"$.{path}", "string"), F.lit(""))

    if layout.items:
        fields = f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>"
        return F.transform(F.try_variant_get(record, f"$.{layout.items}", fields), lambda t: F.struct(
            F.coalesce(t[layout.role], F.lit("")).alias("role"), F.coalesce(t[layout.text], F.lit("")).alias("text")))
    turns = F.array(*[F.struct(F.lit(role).alias("role"), F.array_join(F.filter(
        F.array(*map(text_at, names)), lambda x: x != ""), "\n").alias("text")) for role, names in layout.fixed])
    return F.filter(turns, lambda t: t["text"] != "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def canonical_turns(record: Column, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """A struct of the layout's fingerprint and the turns (role, text) of a variant; parse JSON text first."""
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])

    def mapped(r: Column) -> Column:
        turns = F.lit(None).cast(TURNS)
        for layout in layouts:
            turns = F.when(r["fingerprint"] == fingerprint_of(F.lit(layout.shape)),
                           _layout_turns(r["record"], layout)).otherwise(turns)
        return F.struct(r["fingerprint"].alias("fingerprint"), F.transform(turns, lambda t: F.struct(
            F.coalesce(F.try_element_at(names, t["role"]), t["role"]).alias("role"), t["text"].alias("text"))).alias("turns"))

    return _once(F.struct(record.alias("record"), fingerprint_of(_shape(record)).alias("fingerprint")), mapped)


def _sums_before(sizes: Column, block: int = 256) -> Column:
    """For each element the sum of all before it.

    Arrays grow by copying, so sums run inside blocks first and then over the blocks.
    """
    def running(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0).cast("long")), lambda sums, n: F.concat(
            sums, F.array(F.element_at(sums, -1) + n)))

    def over_blocks(blocks: Column) -> Column:
        # Every list of sums ends with its total.
        before = F.slice(running(F.transform(blocks, lambda b: F.element_at(b, -1))), F.lit(1), F.size(blocks))
        return F.flatten(F.zip_with(blocks, before, lambda b, first: F.transform(
            F.slice(b, F.lit(1), F.size(b) - 1), lambda x: x + first)))

    return _once(sizes, lambda values: _once(F.transform(
        F.sequence(F.lit(0), F.floor(F.size(values) / block)),
        lambda i: running(F.slice(values, (i * block + 1).cast("int"), F.lit(block)))), over_blocks))


def format_turns(turns: Column, template: Template = Template()) -> Column:
    """A struct of ``formatted``, the marked-up text, and ``loss_spans``, one span per turn.

    A span gives the first code point, from 0, and the length of the escaped text
    that the model learns to write; the length is 0 for turns of other roles.
    """
    around = len(template.start) + len(template.middle)

    def laid_out(escaped: Column) -> Column:
        pieces = F.transform(escaped, lambda t: F.concat(
            F.lit(template.start), t["role"], F.lit(template.middle), t["text"], F.lit(template.end)))
        sizes = F.transform(escaped, lambda t: (F.length(t["role"]) + F.length(t["text"]) + around + len(template.end)).cast("long"))
        spans = F.zip_with(escaped, _sums_before(sizes), lambda t, before: F.struct(
            (before + around + F.length(t["role"])).alias("start"),
            F.when(t["role"] == template.escaped(F.lit(template.trained_role)), F.length(t["text"])).otherwise(0).alias("length")))
        return F.struct(F.array_join(pieces, "").alias("formatted"), spans.alias("loss_spans"))

    return _once(F.transform(turns, lambda t: F.struct(
        template.escaped(t["role"]).alias("role"), template.escaped(t["text"]).alias("text"))), laid_out)


def _pieces(formatted: Column, template: Template) -> Column:
    """The text of each turn behind its start marker."""
    return _once(F.split(formatted, _quoted(template.start)), lambda p: F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted text, exactly as they went in."""
    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, template.middle, 1)
        body = F.substr(piece, F.length(head) + len(template.middle) + 1)
        return F.struct(template.unescaped(head).alias("role"),
                        template.unescaped(F.substring_index(body, template.end, 1)).alias("text"))

    return F.transform(_pieces(formatted, template), turn)


def read_loss_text(formatted: Column, loss_spans: Column, template: Template = Template()) -> Column:
    """All text under the loss mask, unescaped span by span and joined."""
    def masked(pieces: Column) -> Column:
        # Spans are looked up in their own turn: cutting them from the whole text would read it anew for each.
        starts = _sums_before(F.transform(pieces, lambda p: (F.length(p) + len(template.start)).cast("long")))
        texts = F.zip_with(F.arrays_zip(pieces.alias("piece"), starts.alias("start")), loss_spans, lambda p, s: template.unescaped(
            F.substr(p["piece"], (s["start"] - p["start"] - len(template.start) + 1).cast("int"), s["length"])))
        return F.array_join(texts, "")

    return _once(_pieces(formatted, template), masked)


def conversation_records(rows: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) gathered into one record per conversation.

    Rows go by turn, a null turn first; rows that share a turn go by role, then text.
    """
    ordered = F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    turns = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(F.to_variant_object(F.struct(turns.alias("turns"))).alias("record"))


def formatted_conversation_digests(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """Format conversations and describe what is read back from the formatted text.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break
    per turn), loss_chars, loss_sha256 and formatted_chars.
    """
    chats = conversation_records(rows).select("conv_id", canonical_turns(F.col("record"))["turns"].alias("turns")) \
        .select("conv_id", format_turns(F.col("turns"), template).alias("chat")).select("conv_id", "chat.*")
    back = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                        read_turns(F.col("formatted"), template).alias("turns"),
                        read_loss_text(F.col("formatted"), F.col("loss_spans"), template).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")
