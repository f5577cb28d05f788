import numpy as np
from pyspark.sql import functions as F

from cardrisk.operators import features as FE
from cardrisk.operators import slot_forest as SF
from cardrisk.plans import training


def made_up_rows(spark, n: int, cards: int):
    """Invented labelled rows; large amounts in one category are fraud."""
    return spark.range(n).selectExpr(
        "concat('t', id) trans_num", f"concat('c', id % {cards}) cc_num", "concat('k', id % 3) category", "concat('m', id % 7) merchant",
        "double(id * 37 % 101) distance", "cast(id * 53 % 997 as decimal(12, 2)) amt", "int(20 + id % 50) age",
        "int(id % 3 = 1 and id * 53 % 997 > 600) label")


def gini(rows, fraud):
    return 2 * fraud * (rows - fraud) / rows if rows else 0.0


def test_every_split_is_the_best_of_its_drawn_slots(spark):
    rows = made_up_rows(spark, 3000, 40)
    fitting = training.fitting_rows(FE.fit_encoding(rows), rows, training.Settings(rate=1.0, bins=50))
    forest = SF.fit(fitting.rows, fitting.encoding, fitting.points, trees=4, depth=3, seed=7)
    held = fitting.rows.toPandas()
    places, label = np.array(held["places"].tolist()), held["label"].to_numpy()
    width, blocks, splits = forest.numFeatures, forest.blocks, 0
    for tree in range(4):
        times = SF._times(held["draw"].to_numpy().view("uint64"), tree, 7)
        assert abs(times.mean() - 1) < 0.1
        inside = {1: np.ones(len(label), bool)}
        for node in range(1, 8):
            if node not in inside or forest.place[tree, node] < 0:
                continue
            here, splits = inside[node], splits + 1
            count = lambda rows: (times[rows].sum(), (times * label)[rows].sum())
            assert count(here) == (forest.rows[tree, node], forest.fraud[tree, node])
            gains = []
            for slot in SF._drawn_slots(np.array([node]), tree, width, 7):
                number = slot - (width - len(fitting.points))
                rights = [places[:, blocks + number] > p for p in fitting.points[number]] if number >= 0 else [(places[:, :blocks] == slot).any(axis=1)]
                for right in rights:
                    (n, f), (a, b) = count(here & right), count(here)
                    gains.append((gini(a, b) - gini(n, f) - gini(a - n, b - f)) / a)
            assert abs(max(gains) - forest.gain[tree, node]) < 1e-9
            place, value = forest.place[tree, node], forest.value[tree, node]
            right = places[:, place] == value if place < blocks else places[:, place] > value
            inside[2 * node], inside[2 * node + 1] = here & ~right, here & right
    assert splits > 4


def test_forest_over_as_many_cards_as_rows(spark):
    """A number for each row and card would take 14 GB here."""
    rows = made_up_rows(spark, 60_000, 60_000)
    models = training.fit(rows, training.Settings(rate=1.0))
    assert models.forest.numFeatures > 60_000 and models.forest.getNumTrees == 20
    scored = training.score_rows(models, rows).agg(F.count("prediction").alias("n"), F.max("fraud_probability").alias("most")).first()
    assert scored.n == 60_000 and 0 < scored.most <= 1


def test_split_points_part_rows_evenly(spark):
    spread = spark.range(1000).selectExpr("array(-1.0D, double(id * 7 % 1000), double(id % 2)) places").repartition(5)
    many, two = SF.split_points(spread, 1, 3, 10)
    assert many.tolist() == [99.5 + 100 * i for i in range(9)] and two.tolist() == [0.5]
