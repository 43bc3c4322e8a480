"""The reports over DataFrames, on small hand-made tables with results worked out by hand."""

import pytest

from revscope.plans import catalog, encoding, graph, models, quality, ratings, text

PRODUCTS = [
    # asin, salesRank, categories, title, price, related
    ("B1", "{'Toys': 4}", "[['Toys', 'Kites']]", "red kite", 10.0, "{'also_viewed': ['B2', 'B3', 'XX']}"),
    ("B2", "{'Toys': 8, 'Home': 3}", "[['Home']]", "blue kite", 30.0, "{'also_viewed': []}"),
    ("B3", None, "[['']]", None, float("nan"), None),
    ("B4", "{}", None, "unknown", None, "{'also_bought': ['B1']}"),
]


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame(
        PRODUCTS,
        "asin string, salesRank string, categories string, title string, price double, related string",
    )


@pytest.fixture(scope="module")
def reviews(spark):
    rows = [("R1", "B1", 5.0), ("R2", "B1", 3.0), ("R1", "B2", 2.0), ("R3", "ZZ", 1.0), ("R4", None, 1.0)]
    return spark.createDataFrame(rows, "reviewerID string, asin string, overall double")


def _one(table):
    [row] = table.collect()
    return row.asDict()


def test_catalog_summary(products):
    assert _one(catalog.catalog_summary(products)) == {"count_total": 4, "mean_price": 20.0}


def test_category_rank_summary(products):
    got = _one(catalog.category_rank_summary(products))
    assert got == {
        "count_total": 5,
        "mean_bestSalesRank": 5.0,
        "variance_bestSalesRank": 7.0,
        "numNulls_category": 2,
        "countDistinct_category": 2,
        "numNulls_bestSalesCategory": 2,
        "countDistinct_bestSalesCategory": 2,
    }


def test_imputation_summary(products):
    got = _one(catalog.imputation_summary(products))
    assert (got["count_total"], got["mean_meanImputedPrice"]) == (4, 20.0)
    assert got["mean_medianImputedPrice"] == 15.0  # the lower median, 10, fills two prices
    assert got["numUnknowns_unknownImputedTitle"] == 2


def test_rating_summary(reviews, products):
    got = _one(ratings.rating_summary(reviews, products))
    assert (got["count_total"], got["mean_meanRating"], got["mean_countRating"]) == (4, 3.0, 1.5)
    assert (got["variance_meanRating"], got["numNulls_meanRating"]) == (2.0, 2)


def test_also_viewed_summary(products):
    got = _one(graph.also_viewed_summary(products))
    assert (got["mean_meanPriceAlsoViewed"], got["numNulls_meanPriceAlsoViewed"]) == (30.0, 3)
    assert (got["mean_countAlsoViewed"], got["numNulls_countAlsoViewed"]) == (1.5, 2)


def test_category_encoding_summary(spark):
    names = [chr(97 + k) for k in range(16)]
    rows = [(f"B{k}", "t", f"[['{name}']]") for k, name in enumerate(names + ["a"] * 4)]
    table = spark.createDataFrame(rows, "asin string, title string, categories string")
    got = _one(encoding.category_encoding_summary(table))
    assert got["count_total"] == 20 and len(got["meanVector_categoryPCA"]) == 15
    assert got["meanVector_categoryOneHot"] == pytest.approx([0.25] + [0.05] * 15)


def test_title_embedding_summary(spark):
    table = spark.createDataFrame([(f"B{k}", "red kite") for k in range(6)], "asin string, title string")
    got = _one(text.title_embedding_summary(table, ["kite", "boat"], min_count=5))
    assert (got["count_total"], got["size_vocabulary"]) == (6, 2)
    assert [w.word for w in got["word_0_synonyms"]] == ["red"] and got["word_1_synonyms"] == []


def test_model_summaries(spark):
    rows = [(k, [float(k % 2)] * 8, 1.0 + 4 * (k % 2)) for k in range(80)]
    table = spark.createDataFrame(rows, "example_id long, features array<double>, overall double")
    assert _one(models.rating_model_summary(table, table))["test_rmse"] < 0.5
    got = _one(models.model_selection_summary(table, table))
    assert len(got) == 5 and all(v < 0.5 for v in got.values())


def test_quality_rows(reviews, products):
    rows = {(r.question, r.item): r.value for r in quality.quality_rows(reviews, products).collect()}
    assert rows["q1", "products.price"] == 50.0 and rows["q1", "reviews.asin"] == 20.0
    assert rows["q2", "price_overall"] == -0.76  # prices 10, 10, 30 and ratings 5, 3, 2
    assert (rows["q3", "mean"], rows["q3", "50%"], rows["q3", "max"]) == (20.0, 20.0, 30.0)
    assert {i: v for (q, i), v in rows.items() if q == "q4"} == {"Toys": 1, "Home": 1, "": 1}
    assert rows["q5", "dangling_reviews"] == 1 and rows["q6", "dangling_related"] == 1


def test_quality_rows_read_each_table_few_times(spark, sf01):
    from revscope.sources.tables import read_products, read_reviews

    rows = quality.quality_rows(read_reviews(spark, sf01), read_products(spark, sf01))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert sum("reviews.parquet" in line for line in scans) <= 2
    assert sum("products.parquet" in line for line in scans) <= 5
