-- What each column of every declared config pair needs before a copy.
WITH pairs AS (SELECT DISTINCT c.source, c.target, s.table_name AS s_t, d.table_name AS d_t FROM transfer_config c
               JOIN (SELECT DISTINCT table_name FROM column_catalog) s ON lower(s.table_name) = lower(c.source)
               JOIN (SELECT DISTINCT table_name FROM column_catalog) d ON lower(d.table_name) = lower(c.target)),
sc AS (SELECT p.source, p.target, k.column_name, k.data_type AS source_type, k.comment
       FROM pairs p JOIN column_catalog k ON k.table_name = p.s_t),
dc AS (SELECT p.source, p.target, k.column_name, k.data_type AS target_type, k.char_max
       FROM pairs p JOIN column_catalog k ON k.table_name = p.d_t),
j AS (SELECT coalesce(sc.source, dc.source) AS source, coalesce(sc.target, dc.target) AS target,
             coalesce(sc.column_name, dc.column_name) AS column_name, source_type, target_type, comment, char_max
      FROM sc FULL JOIN dc ON sc.source = dc.source AND sc.target = dc.target AND sc.column_name = dc.column_name),
r AS (SELECT *,
        CASE upper(source_type) WHEN 'TINYINT' THEN 1 WHEN 'SMALLINT' THEN 2 WHEN 'INT' THEN 3 WHEN 'INTEGER' THEN 3
                                WHEN 'BIGINT' THEN 4 END AS sr,
        CASE upper(target_type) WHEN 'TINYINT' THEN 1 WHEN 'SMALLINT' THEN 2 WHEN 'INT' THEN 3 WHEN 'INTEGER' THEN 3
                                WHEN 'BIGINT' THEN 4 END AS tr,
        TRY_CAST(regexp_extract(upper(source_type), '^DECIMAL\((\d+),(\d+)\)$', 1) AS INTEGER) AS sp,
        TRY_CAST(regexp_extract(upper(source_type), '^DECIMAL\((\d+),(\d+)\)$', 2) AS INTEGER) AS ss,
        TRY_CAST(regexp_extract(upper(target_type), '^DECIMAL\((\d+),(\d+)\)$', 1) AS INTEGER) AS tp,
        TRY_CAST(regexp_extract(upper(target_type), '^DECIMAL\((\d+),(\d+)\)$', 2) AS INTEGER) AS ts
      FROM j)
SELECT source, target, column_name, source_type, target_type,
       CASE WHEN target_type IS NULL THEN 'dropped'
            WHEN source_type IS NULL THEN 'missing'
            WHEN regexp_matches(replace(coalesce(comment, ''), '%%', ''), '%[Is]') THEN 'template'
            WHEN upper(target_type) = 'BOOLEAN' AND upper(source_type) = 'STRING' THEN 'boolean_text'
            WHEN coalesce(tr < sr, false) OR coalesce(tp - ts < sp - ss OR ts < ss, false) OR char_max IS NOT NULL
              THEN 'narrowing'
            WHEN upper(target_type) = upper(source_type) THEN 'same'
            ELSE 'cast' END AS status
FROM r
