SELECT e.element_id, e.load_id,
       CASE WHEN l.base_time IS NULL THEN 'no_base_time' WHEN _begin IS NULL THEN 'no_begin'
            WHEN NOT (regexp_matches(_begin, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$') AND CAST(round(TRY_CAST(regexp_replace(_begin, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(38,12)) * 1000000) AS BIGINT) IS NOT NULL) THEN 'bad_begin' WHEN _id IS NULL THEN 'no_id'
            WHEN length(_id) > 50 THEN 'long_id' WHEN NOT ((_nVehContrib IS NULL OR (regexp_matches(_nVehContrib, '^[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*$') AND TRY_CAST(regexp_replace(_nVehContrib, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) IS NOT NULL)) AND (_flow IS NULL OR regexp_matches(_flow, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$')) AND (_occupancy IS NULL OR regexp_matches(_occupancy, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$')) AND (_speed IS NULL OR regexp_matches(_speed, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$')) AND (_length IS NULL OR regexp_matches(_length, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$')) AND (_nVehEntered IS NULL OR (regexp_matches(_nVehEntered, '^[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*$') AND TRY_CAST(regexp_replace(_nVehEntered, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) IS NOT NULL))) THEN 'bad_measure' END AS reason
FROM interval_elements e LEFT JOIN load_files l ON l.load_id = e.load_id
