-- Inserts, updates and deletes from users_v1 to users_v2.
WITH o AS (SELECT id, struct_pack(id := id, name := name, email := email) AS img FROM users_v1),
n AS (SELECT id, struct_pack(id := id, name := name, email := email) AS img FROM users_v2)
SELECT coalesce(o.id, n.id) AS id,
  CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
  o.img AS before, n.img AS after
FROM o FULL OUTER JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.img.name IS DISTINCT FROM n.img.name OR o.img.email IS DISTINCT FROM n.img.email
