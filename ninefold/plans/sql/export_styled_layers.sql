SELECT
    n.layer, c.bimode, c.bimode AS legend_label, c.fill_color, 4326 AS srid,
    (SELECT count(*) FROM build_atlas AS a WHERE a.layer = n.layer AND a.bimode = c.bimode) AS feature_count
FROM layer_names AS n
JOIN class_colors AS c ON true
