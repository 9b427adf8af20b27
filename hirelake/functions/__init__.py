"""Column-level rules shared by the jobs: regions, money, dates, geo, labels."""
