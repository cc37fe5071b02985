-- Role of every source column of the text-label table, plus the derived brand and its index.
WITH cols AS (
  SELECT column_name, ordinal_position AS pos,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns WHERE table_name = 'subscriber_snapshot'
), roles AS (
  SELECT column_name, data_type, pos,
         CASE WHEN column_name = 'mbl_no' THEN 'id'
              WHEN column_name = 'label' THEN 'label'
              WHEN column_name IN (SELECT column_name FROM drop_list WHERE job = 'A') THEN 'dropped'
              WHEN data_type IN ('int', 'bigint', 'double') THEN 'feature'
              ELSE 'rejected' END AS role
  FROM cols
), feat AS (
  SELECT column_name, row_number() OVER (ORDER BY pos) - 1 AS slot FROM roles WHERE role = 'feature'
)
SELECT r.column_name, r.data_type, r.role, CAST(f.slot AS INTEGER) AS slot
FROM roles r LEFT JOIN feat f USING (column_name)
UNION ALL SELECT 'brand', 'string', 'category', CAST(NULL AS INTEGER)
UNION ALL SELECT 'brand_index', 'double', 'feature', CAST((SELECT count(*) FROM feat) AS INTEGER)
