"""Table operators: sessions, statistics, lift matching, data quality."""
