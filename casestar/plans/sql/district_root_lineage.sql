WITH RECURSIVE walk(district_id, root_id, next, depth, path) AS (
  SELECT kode_kab, kode_kab, parent_kab, 0, [kode_kab] FROM region_codes
  UNION ALL
  SELECT w.district_id, p.kode_kab, p.parent_kab, w.depth + 1, list_prepend(p.kode_kab, w.path)
  FROM walk w JOIN region_codes p ON p.kode_kab = w.next
),
lineage AS (
  SELECT district_id, root_id, CAST(depth AS INT) AS depth, path, next IS NOT NULL AS broken
  FROM walk w WHERE NOT EXISTS (SELECT 1 FROM region_codes p WHERE p.kode_kab = w.next)
)
SELECT * FROM lineage
