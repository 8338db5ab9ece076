WITH v AS (SELECT e.load_id, e.seq, CASE WHEN 0 IS NULL THEN 'no_base_time' WHEN _begin IS NULL THEN 'no_begin'
            WHEN NOT (regexp_matches(_begin, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$') AND CAST(round(TRY_CAST(regexp_replace(_begin, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(38,12)) * 1000000) AS BIGINT) IS NOT NULL) THEN 'bad_begin' WHEN _id IS NULL THEN 'no_id'
            WHEN length(_id) > 50 THEN 'long_id' WHEN NOT ((_nVehContrib IS NULL OR (regexp_matches(_nVehContrib, '^[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*$') AND TRY_CAST(regexp_replace(_nVehContrib, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) IS NOT NULL)) AND (_flow IS NULL OR regexp_matches(_flow, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$')) AND (_occupancy IS NULL OR regexp_matches(_occupancy, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$')) AND (_speed IS NULL OR regexp_matches(_speed, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$')) AND (_length IS NULL OR regexp_matches(_length, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$')) AND (_nVehEntered IS NULL OR (regexp_matches(_nVehEntered, '^[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*$') AND TRY_CAST(regexp_replace(_nVehEntered, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) IS NOT NULL))) THEN 'bad_measure' END IS NOT NULL AS bad FROM interval_elements e),
p AS (SELECT load_id, count(*) FILTER (WHERE bad) AS bad_elements, min(seq) FILTER (WHERE bad) AS first_bad_seq FROM v GROUP BY 1),
j AS (SELECT p.load_id, l.file_path, l.base_time IS NULL AS missing_base_time, p.bad_elements, p.first_bad_seq,
             l.base_time IS NOT NULL AND p.bad_elements = 0 AS accepted
      FROM p LEFT JOIN load_files l ON l.load_id = p.load_id),
r AS (SELECT l.base_time + to_microseconds(CAST(round(TRY_CAST(regexp_replace(_begin, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(38,12)) * 1000000) AS BIGINT)) AS time, e._id AS detector_id,
       CASE WHEN _nVehContrib IS NULL THEN 0 WHEN regexp_matches(_nVehContrib, '^[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*$') THEN TRY_CAST(regexp_replace(_nVehContrib, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS nVehContrib,
       CASE WHEN _flow IS NULL THEN 0.0 WHEN regexp_matches(_flow, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$') THEN TRY_CAST(regexp_replace(_flow, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS flow,
       CASE WHEN _occupancy IS NULL THEN 0.0 WHEN regexp_matches(_occupancy, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$') THEN TRY_CAST(regexp_replace(_occupancy, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS occupancy,
       CASE WHEN _speed IS NULL THEN 0.0 WHEN regexp_matches(_speed, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$') THEN TRY_CAST(regexp_replace(_speed, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS speed,
       CASE WHEN _length IS NULL THEN 0.0 WHEN regexp_matches(_length, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$') THEN TRY_CAST(regexp_replace(_length, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS length,
       CASE WHEN _nVehEntered IS NULL THEN 0 WHEN regexp_matches(_nVehEntered, '^[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*$') THEN TRY_CAST(regexp_replace(_nVehEntered, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS nVehEntered
FROM interval_elements e JOIN load_files l ON l.load_id = e.load_id
WHERE e.load_id IN (SELECT load_id FROM j WHERE accepted))
SELECT time - to_microseconds((((epoch_us(time) - 946857600000000) % 300000000) + 300000000) % 300000000) AS bucket, detector_id, count(*) AS readings,
       CAST(sum(CAST(flow AS DECIMAL(38,10))) AS DOUBLE) / count(flow) AS avg_flow,
       max(flow) AS max_flow, CAST(sum(nVehEntered) AS BIGINT) AS total_vehicles
FROM r GROUP BY ALL
