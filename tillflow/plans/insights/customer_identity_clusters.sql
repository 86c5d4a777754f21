-- needs: logged_changes
WITH RECURSIVE sightings AS (
    SELECT DISTINCT id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone FROM (
        SELECT id, phone_number FROM customers UNION SELECT id, phone_number FROM customers_resync
        UNION SELECT img.customers.id, img.customers.phone_number FROM logged_changes WHERE table_name = 'customers')
), links AS (
    SELECT a.id AS one, b.id AS other FROM sightings a JOIN sightings b USING (phone)
    WHERE length(phone) >= 7 AND phone <> repeat(phone[1], length(phone))
), reach(id, reached) AS (
    SELECT DISTINCT id, id FROM sightings
    UNION SELECT id, other FROM reach JOIN links ON one = reached
)
SELECT id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY id
