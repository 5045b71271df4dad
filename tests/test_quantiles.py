import math
import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from chopcast.functions.numeric import interpolate_down
from chopcast.session import create_small_df


def test_interpolation_rounds_down_to_nearest_double(spark):
    rng, cases = random.Random(2), []
    for _ in range(3000):
        lower = round(rng.uniform(-5, 20), rng.choice([0, 2, 17]))
        upper = rng.choice(
            [math.nextafter(lower, 99), lower + 1, lower + 9 * rng.random()]
        )
        tenths = rng.randint(1, 9)
        exact = Fraction(lower) + (Fraction(upper) - Fraction(lower)) * tenths / 10
        floor = (
            float(exact) if float(exact) <= exact else math.nextafter(float(exact), -99)
        )
        cases.append((lower, upper, tenths, floor))
    df = create_small_df(
        spark, cases, "lower double, upper double, tenths int, floor double"
    )
    actual = interpolate_down(F.col("lower"), F.col("upper"), F.col("tenths"), 10)
    assert df.withColumn("found", actual).where("found != floor").collect() == []
