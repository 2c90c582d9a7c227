-- Calendar days from creation to delivery of each shipment's current version.
WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM shipments)
           QUALIFY ROW_NUMBER() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1)
SELECT shipment_id, CAST(delivered_at AS DATE) - CAST(created_at AS DATE) AS days_to_deliver FROM s
