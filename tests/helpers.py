"""Small builders for hand-made input tables."""

from tickwise import schemas


def df(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])


def state(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def close_vec(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
