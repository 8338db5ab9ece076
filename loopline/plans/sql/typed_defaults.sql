SELECT element_id,
       CASE WHEN _nVehContrib IS NULL THEN 0 WHEN regexp_matches(_nVehContrib, '^[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*$') THEN TRY_CAST(regexp_replace(_nVehContrib, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS nVehContrib,
       CASE WHEN _flow IS NULL THEN 0.0 WHEN regexp_matches(_flow, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$') THEN TRY_CAST(regexp_replace(_flow, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS flow,
       CASE WHEN _occupancy IS NULL THEN 0.0 WHEN regexp_matches(_occupancy, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$') THEN TRY_CAST(regexp_replace(_occupancy, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS occupancy,
       CASE WHEN _speed IS NULL THEN 0.0 WHEN regexp_matches(_speed, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$') THEN TRY_CAST(regexp_replace(_speed, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS speed,
       CASE WHEN _length IS NULL THEN 0.0 WHEN regexp_matches(_length, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$') THEN TRY_CAST(regexp_replace(_length, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS length,
       CASE WHEN _nVehEntered IS NULL THEN 0 WHEN regexp_matches(_nVehEntered, '^[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*$') THEN TRY_CAST(regexp_replace(_nVehEntered, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS nVehEntered,
       list_filter([CASE WHEN NOT (_nVehContrib IS NULL OR (regexp_matches(_nVehContrib, '^[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*$') AND TRY_CAST(regexp_replace(_nVehContrib, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) IS NOT NULL)) THEN 'nVehContrib' END, CASE WHEN NOT (_flow IS NULL OR regexp_matches(_flow, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$')) THEN 'flow' END, CASE WHEN NOT (_occupancy IS NULL OR regexp_matches(_occupancy, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$')) THEN 'occupancy' END, CASE WHEN NOT (_speed IS NULL OR regexp_matches(_speed, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$')) THEN 'speed' END, CASE WHEN NOT (_length IS NULL OR regexp_matches(_length, '^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$')) THEN 'length' END, CASE WHEN NOT (_nVehEntered IS NULL OR (regexp_matches(_nVehEntered, '^[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*$') AND TRY_CAST(regexp_replace(_nVehEntered, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) IS NOT NULL)) THEN 'nVehEntered' END], lambda x: x IS NOT NULL) AS bad_attributes
FROM interval_elements
