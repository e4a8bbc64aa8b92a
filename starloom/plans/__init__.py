"""Silver models and the OLAP / analytics plans over the star schema."""
