SELECT *
FROM (
    VALUES
        ('1.1', '#fffdf0'), ('1.2', '#e6f1e0'), ('1.3', '#d4e5f7'),
        ('2.1', '#fdf3ab'), ('2.2', '#bfdebe'), ('2.3', '#a1c7eb'),
        ('3.1', '#e6d201'), ('3.2', '#7ec6b0'), ('3.3', '#007fc4')
) AS palette(bimode, fill_color)
