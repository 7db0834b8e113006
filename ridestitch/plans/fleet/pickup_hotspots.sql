-- uses: track_points
WITH RECURSIVE
cells AS (
    SELECT floor(latitude * 1000)::INT AS cell_row, floor(longitude * 1000)::INT AS cell_col,
           count(*) AS pickups
    FROM track_points
    WHERE ride_status = 'pickup'
    GROUP BY ALL
),
dense AS MATERIALIZED (SELECT * FROM cells WHERE pickups > (SELECT avg(pickups) FROM cells)),
reachable(cell, reached) AS (
    SELECT dense, dense FROM dense
    UNION
    SELECT cell, dense FROM reachable
    JOIN dense ON dense.cell_row BETWEEN reached.cell_row - 1 AND reached.cell_row + 1
              AND dense.cell_col BETWEEN reached.cell_col - 1 AND reached.cell_col + 1
)
SELECT cell.cell_row, cell.cell_col, cell.pickups,
       min(reached).cell_row AS hotspot_row, min(reached).cell_col AS hotspot_col,
       count(*) AS hotspot_cells, sum(reached.pickups)::BIGINT AS hotspot_pickups
FROM reachable
GROUP BY ALL
