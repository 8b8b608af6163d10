"""A hand-made panel covering dirty text, NULLs, zero divisors, a missing year,
a one-row area and keys that only one table has. All figures are made up.

Areas: 1 Alpha, 2 Beta, 3 Gamma, 4 Delta, 6 Zeta.
"""

from __future__ import annotations

from datetime import datetime

from demopanel.sources.tables import DEATHS_SCHEMA, POPULATION_SCHEMA, VITALS_SCHEMA

T0 = datetime(2010, 1, 1)
NAMES = {1: "Alpha", 2: "Beta", 3: "Gamma", 4: "Delta", 6: "Zeta"}

# area, year, total_population
POPULATION = [
    (1, 2000, 1000.0), (1, 2001, 1250.0), (1, 2002, 2000.0), (1, 2003, 2500.0),
    (2, 2000, 800.0), (2, 2001, 400.0), (2, 2003, 200.0),
    (3, 2000, 500.0),
    (6, 2000, 0.0), (6, 2001, 100.0), (6, 2002, None),
]
# area, year, total_deaths, infant_deaths
DEATHS = [
    (1, 2000, 10.0, "4"), (1, 2001, 15.0, "5"), (1, 2002, 15.0, "4"), (1, 2003, 30.0, "5"),
    (2, 2000, 40.0, "n/a"), (2, 2001, 50.0, "2"), (2, 2003, 25.0, "1"),
    (4, 2000, 7.0, "3"), (4, 2001, 14.0, "x"),
    (3, 2000, 5.0, "1"),
    (6, 2000, 0.0, "0"), (6, 2001, 2.0, "1"), (6, 2002, 3.0, "1"),
]
# area, year, birth_rate, net_migration, life_expectancy
VITALS = [
    (1, 2000, "20", 1.0, 70.0), (1, 2001, "18", -2.0, 71.0), (1, 2002, "16", -14.0, 72.0), (1, 2003, "14", -20.0, 73.0),
    (2, 2000, "10", 0.0, 60.0), (2, 2001, None, 3.0, None), (2, 2003, "8", -5.0, 62.0),
    (3, 2000, "12", 0.5, 80.0),
    (6, 2000, "9", 0.0, 65.0), (6, 2001, "9", 0.0, 65.0),
]


def panels(spark):
    pop = spark.createDataFrame(
        [(a, NAMES[a], f"{NAMES[a]} area", y, p, T0) for a, y, p in POPULATION], POPULATION_SCHEMA
    )
    deaths = spark.createDataFrame([(a, NAMES[a], y, d, i, T0) for a, y, d, i in DEATHS], DEATHS_SCHEMA)
    vitals = spark.createDataFrame(
        [(a, NAMES[a], y, b, m, le, 2.0, T0) for a, y, b, m, le in VITALS], VITALS_SCHEMA
    )
    return pop, deaths, vitals
