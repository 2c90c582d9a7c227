-- Current version of each shipment: its row with the greatest updated_at.
SELECT * FROM (SELECT DISTINCT * FROM shipments)
QUALIFY ROW_NUMBER() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1
