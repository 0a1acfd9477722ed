"""Sector matching: which listings are compared, and how often their sector is worked out."""

import random

from pyspark.sql import functions as F

from sitescout.functions.similarity import letters, may_be_similar, similarity

ENTITIES = "tank_row long, facility_name string, latitude double, longitude double"


def row(number, name, code, title=None):
    return (number, name, None, None, None, None, None, code, title, "40.0", "-75.0")


def test_letters_turn_no_similar_names_down(spark):
    draw = random.Random(5)
    pairs = []
    for _ in range(3000):
        name = "".join(draw.choice("ABCDEŁ 12") for _ in range(draw.randrange(1, 30)))
        other = list(name)
        for _ in range(draw.randrange(4)):
            other.insert(draw.randrange(len(other) + 1), draw.choice("ABCXYZ"))
            del other[draw.randrange(len(other))]
        pairs.append((name, "".join(other)))
    a, b = F.col("a"), F.col("b")
    rows = spark.createDataFrame(pairs, "a string, b string").filter(similarity(a, b) >= 88)
    lost = rows.filter(~may_be_similar(letters(a), F.length(a), letters(b), F.length(b), 88))
    assert rows.count() > 300 and lost.count() == 0
