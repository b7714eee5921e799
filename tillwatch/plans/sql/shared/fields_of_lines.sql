-- Expects: lines, each with the header of its source. One row per data line and header field.
WITH split AS (
    SELECT *,
           string_split(header, ',') AS names,
           regexp_extract_all(raw_line || ',', '((?:[^,"]|"[^"]*")*),', 1) AS raw_fields,
           CASE WHEN len(regexp_extract_all(raw_line, '"')) % 2 = 1 THEN 'open_quote'
                WHEN len(raw_fields) > len(names) THEN 'surplus_fields' END AS fault
    FROM lines
    WHERE raw_line NOT IN ('', header)
), unquoted AS (
    SELECT line_id, file_name, raw_line, fault, place, names[place] AS name,
           if(raw_fields[place] LIKE '"%"', replace(raw_fields[place][2:-2], '""', '"'),
              raw_fields[place]) AS text
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM split)
), texts AS (
    SELECT * REPLACE (
        if(text IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null',
                    'None', 'NaN', 'nan', '-NaN', '-nan',
                    '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'),
           NULL, text) AS text)
    FROM unquoted
), checked AS (
    SELECT *,
           text IS NOT NULL AND CASE WHEN name = 'id_user' THEN as_integer IS NULL
                                     WHEN name = 'is_fraud' THEN try_cast(as_integer AS INT) IS NULL
                                     WHEN name = 'amount' THEN as_decimal IS NULL
                                     WHEN name LIKE 'timestamp%' THEN as_time IS NULL END
               AS unreadable
    FROM texts LEFT JOIN (${readings_of_texts}) USING (text)
)
SELECT *,
       coalesce(fault,
                'bad_' || arg_min(name, place) FILTER (unreadable) OVER (PARTITION BY line_id))
           AS reason
FROM checked
