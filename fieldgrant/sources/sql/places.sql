-- places: direccion with the first entry of the canton list that matches its canton.
places AS (
    SELECT d.*, c.provincia, c.zona, c.region
    FROM direccion d
    LEFT JOIN canton_provincia c ON c.canton = upper(d.canton)
    QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY c.orden) = 1
)
