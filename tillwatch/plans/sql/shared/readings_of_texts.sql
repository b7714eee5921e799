-- Expects: texts(text). What each text means as a whole number, a decimal and a time, if anything.
SELECT text,
       if(regexp_full_match(bare, '[+-]?[0-9]+'), try_cast(bare AS BIGINT), NULL) AS as_integer,
       if(regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(bare AS DOUBLE)),
          try_cast(bare AS DOUBLE), NULL) AS as_decimal,
       if(regexp_full_match(bare, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?'
                                  || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
              AND bare NOT LIKE '0000%',
          timezone('UTC', try_cast(bare[1:19] AS TIMESTAMP) + to_microseconds(micros - ahead)),
          NULL) AS as_time
FROM (
    SELECT DISTINCT text,
           trim(text, ' ') AS bare,
           rpad(regexp_extract(bare, '\.(\d{1,6})', 1), 6, '0')::BIGINT AS micros,
           regexp_extract(bare[20:], '[+-]\d\d:\d\d') AS zone,
           coalesce(try_cast(zone[1:3] AS BIGINT) * 60
                        + try_cast(zone[1] || zone[5:6] AS BIGINT), 0) * 60000000 AS ahead
    FROM texts
)
