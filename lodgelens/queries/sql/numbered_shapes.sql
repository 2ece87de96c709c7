SELECT row_number() OVER () AS shape, * FROM tract_shapes
