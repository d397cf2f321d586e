-- Tree of visible and whitelisted indicators: parent slug by exact title, depth and path.
WITH RECURSIVE kept AS (
  SELECT indicator_slug AS slug, indicator_title AS title, parent FROM indicators
  WHERE visible_on_platform = 'y' OR indicator_slug IN ('topsis-score')),
nodes AS (
  SELECT k.slug, k.title, (SELECT min(p.slug) FROM kept p WHERE p.title = k.parent) AS parent_slug FROM kept k),
walk AS (
  SELECT slug, parent_slug AS up, 0 AS depth, slug AS path FROM nodes
  UNION ALL
  SELECT w.slug, n.parent_slug, w.depth + 1, w.up || '/' || w.path FROM walk w JOIN nodes n ON n.slug = w.up)
SELECT n.slug, n.title, n.parent_slug, CAST(w.depth AS INTEGER) AS depth, w.path
FROM nodes n JOIN walk w ON w.slug = n.slug AND w.up IS NULL
