SELECT * FROM tag_layers
