-- uses: listing_snapshots_dedup
WITH starts AS (
    SELECT *, row_number() OVER own AS place, count(*) OVER (PARTITION BY city, listing_id) AS total
    FROM listing_snapshots_dedup
    WINDOW own AS (PARTITION BY city, listing_id ORDER BY snapshot_date)
    QUALIFY place = 1
        OR host_id IS DISTINCT FROM lag(host_id) OVER own
        OR room_type IS DISTINCT FROM lag(room_type) OVER own
        OR accommodates IS DISTINCT FROM lag(accommodates) OVER own
)
SELECT city, listing_id, (row_number() OVER versions)::INTEGER AS version, host_id, room_type,
       accommodates, snapshot_date AS valid_from, lead(snapshot_date) OVER versions AS valid_to,
       coalesce(lead(place) OVER versions, total + 1) - place AS snapshots
FROM starts
WINDOW versions AS (PARTITION BY city, listing_id ORDER BY snapshot_date)
