"""starmart: a PySpark warehouse load and reports for a music-streaming app.

Raw JSON activity logs and a JSON song catalogue become typed staging tables
(with quarantine), a star schema (users, songs, artists, time, songplays),
quality reports, listening analytics, models and streaming loads.
"""
