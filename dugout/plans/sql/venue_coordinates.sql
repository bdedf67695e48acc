-- One coordinate pair per venue from the first venue entry; where a venue's rows
-- disagree, the greatest pair (by latitude, then longitude) is kept.
SELECT venue_id, lat, lon
FROM (SELECT venue_id, venues[1].location.defaultCoordinates.latitude AS lat,
             venues[1].location.defaultCoordinates.longitude AS lon
      FROM venue_feed WHERE len(venues) > 0)
WHERE lat IS NOT NULL AND lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY lat DESC, lon DESC) = 1
