"""Column functions and literal decoding on hand-written odd values (made up for the tests,
including deliberately malformed literals)."""



from revscope.functions import (
    decode_categories,
    decode_related,
    decode_sales_rank,
    epoch_year,
    first_category,
    first_entry,
    present,
    round_half_even,
    text_year,
    title_tokens,
    utc_date,
    vote_counts,
)


def _one(spark, value, expr, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_vote_pairs(spark):
    cases = {
        "[2, 3]": (2, 3),
        "[2,3]": (2, 3),
        "[ 4 ,5 ]": (4, 5),
        "[]": (None, None),
        "[1]": (None, None),
        "[1, 2, 3]": (None, None),
        "2, 3": (None, None),
    }
    for text, want in cases.items():
        h, t = vote_counts("v")
        got = spark.createDataFrame([(text,)], "v string").select(h, t).first()
        assert tuple(got) == want, text


def test_text_year(spark):
    assert _one(spark, "09 3, 2013", text_year("v")) == 2013
    assert _one(spark, "2013-09-23", text_year("v")) is None
    assert _one(spark, "abc", text_year("v")) is None


def test_epoch_year_ignores_leap_days(spark):
    # 2013-12-21 00:00 UTC: the 365-day count has already reached 2014.
    assert _one(spark, 1387584000, epoch_year("v"), "v bigint") == 2014
    assert str(_one(spark, 1387584000, utc_date("v"), "v bigint")) == "2013-12-21"


def test_present_turns_nan_into_null(spark):
    assert _one(spark, float("nan"), present("v"), "v double") is None
    assert _one(spark, 0.0, present("v"), "v double") == 0.0


def test_round_half_even(spark):
    assert _one(spark, 0.125, round_half_even("v"), "v double") == 0.12
    assert _one(spark, 0.135, round_half_even("v"), "v double") == 0.14
    assert _one(spark, 2.5, round_half_even("v", 0), "v double") == 2.0


def test_categories_first_name(spark):
    rows = ["[['Books', 'Art']]", "[['']]", "[[]]", "[]", None, "junk", '[["Kids\' Books"]]',
            "[['D\\xe9cor & Lighting']]"]
    df = spark.createDataFrame([(r,) for r in rows], "v string")
    got = [r[0] for r in df.select(first_category(decode_categories("v"), False)).collect()]
    assert got == ["Books", "", None, None, None, None, "Kids' Books", "Décor & Lighting"]
    blank = [r[0] for r in df.select(first_category(decode_categories("v"), True)).collect()]
    assert blank[1] is None


def test_escaped_backslash_is_not_a_hex_escape(spark):
    value = "[['a\\\\xe9']]"  # the text a\\xe9: an escaped backslash, then 'xe9'
    got = _one(spark, value, first_category(decode_categories("v"), False))
    assert got == "a\\xe9"


def test_sales_rank_dict_semantics(spark):
    df = spark.createDataFrame(
        [("{'A': 1, 'B': 2, 'A': 3}",), ("{}",), (None,), ("{'A': 1.5}",), ("{\"Kid's\": 4}",)],
        "v string",
    )
    maps = [r[0] for r in df.select(decode_sales_rank("v")).collect()]
    assert maps[0] == {"A": 3, "B": 2}
    assert maps[1] == {}
    assert maps[2] is None and maps[3] is None
    assert maps[4] == {"Kid's": 4}
    firsts = [r[0] for r in df.select(first_entry(decode_sales_rank("v"))).collect()]
    assert tuple(firsts[0]) == ("A", 3)
    assert firsts[1] is None


def test_related_lists_keep_order_and_repeats(spark):
    got = _one(spark, "{'also_viewed': ['b', 'b', 'c'], 'also_bought': []}", decode_related("v"))
    assert got == {"also_viewed": ["b", "b", "c"], "also_bought": []}


def test_title_tokens(spark):
    got = _one(spark, "  Red  KETTLE, ÉCRU ", title_tokens("v"))
    assert got == ["", "", "red", "", "kettle,", "écru", ""]
    assert _one(spark, None, title_tokens("v")) == ["unknown"]


def test_no_python_udfs_in_column_functions(spark):
    df = spark.createDataFrame([("[1, 2]", "[['x']]")], "h string, c string")
    h, t = vote_counts("h")
    plan = df.select(h, t, first_category(decode_categories("c"), True))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text



def test_literals_of_another_shape_are_null(spark):
    from revscope.functions.literals import decode_categories, decode_related, decode_sales_rank

    # Made-up malformed literals beside valid ones.
    rows = [("[['a']] junk", None), ("[[1, 2]]", None), ("['a']", None), ("[[['a']]]", None),
            ("[['a, ]', \"b's\"], []]", [["a, ]", "b's"], []]), ("[]", [])]
    df = spark.createDataFrame([(t,) for t, _ in rows], "t string")
    assert [r[0] for r in df.select(decode_categories("t")).collect()] == [w for _, w in rows]
    rows = [("{'v': [['a']]}", None), ("{'v': ['a', 'b'], 'w': []}", {"v": ["a", "b"], "w": []}),
            ("{'v': ['a']} x", None), ("{}", {})]
    df = spark.createDataFrame([(t,) for t, _ in rows], "t string")
    assert [r[0] for r in df.select(decode_related("t")).collect()] == [w for _, w in rows]
    rows = [("{'a': 12, 'b': 3}", {"a": 12, "b": 3}), ("{'a': [1]}", None)]
    df = spark.createDataFrame([(t,) for t, _ in rows], "t string")
    assert [r[0] for r in df.select(decode_sales_rank("t")).collect()] == [w for _, w in rows]
