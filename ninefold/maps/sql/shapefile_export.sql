SELECT layer, count(ogc_fid) AS feature_count FROM layer_names LEFT JOIN build_atlas USING (layer) GROUP BY layer
