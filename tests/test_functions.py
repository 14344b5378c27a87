from pyspark.sql import functions as F

from ratinglab.functions import dates, hashing, numbers, text


def col_values(spark, values, expr, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_name}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_int_takes_whole_part_and_rejects_the_rest(spark):
    got = col_values(spark, [" 12 ", "", "n/a", "4.7", "1e3", "99999999999", "+5", "-3.", "2011\r", "\x1f2009", None],
                     numbers.parse_int)
    assert got == [12, None, None, 4, None, None, 5, -3, 2011, 2009, None]


def test_parse_int_ignores_inner_line_terminators(spark):
    assert col_values(spark, ["12 ", "12\n"], numbers.parse_int) == [None, 12]


def test_parse_double_accepts_exponents_only_in_decimal_form(spark):
    got = col_values(spark, [" 4.1 ", "1e3", "4,12", "-", ".5", "5.", "1d", "NaN", None], numbers.parse_double)
    assert got == [4.1, 1000.0, None, None, 0.5, 5.0, None, None, None]


def test_normalize_text_deletes_rather_than_replaces(spark):
    assert col_values(spark, ["Café, No.1\nTwo"], text.normalize_text) == ["caf no1two"]


def test_token_count_counts_empty_pieces(spark):
    assert col_values(spark, [None, "", "a  b "], text.token_count) == [None, 1, 4]


def test_word_count_uses_ascii_white_space_only(spark):
    got = col_values(spark, [None, "  ", "a\n\tb", "\nword\n", "a\x0bb\x0cc", "a b", "x\x01y z"], text.word_count)
    assert got == [0, 0, 2, 1, 3, 1, 2]


def test_length_category_bounds(spark):
    got = col_values(spark, [0, 20, 21, 50, 51], text.length_category, "int")
    assert got == ["Short", "Short", "Medium", "Medium", "Long"]


def test_strip_control_chars_keeps_del(spark):
    assert col_values(spark, [None, "a\tb\x7f"], text.strip_control_chars) == ["", "ab\x7f"]


def test_strip_edges_or_null(spark):
    got = col_values(spark, [None, "  ", " \n a b\t\r\n", "x "], text.strip_edges_or_null)
    assert got == [None, None, "a b", "x "]


def test_stringify_renders_author_structs(spark):
    df = spark.createDataFrame(
        [([("7", "")],), ([("7", ""), ("9", "Editor"), (None, "x")],), ([],), (None,)],
        "a array<struct<author_id:string,role:string>>",
    )
    got = [r[0] for r in df.select(text.stringify("a")).collect()]
    assert got == ["[{7, }]", "[{7, }, {9, Editor}, {null, x}]", "[]", None]


def test_added_month_reads_both_forms(spark):
    got = col_values(
        spark,
        ["Tue Jul 25 10:02:50 -0700 2017", "2015-03-02", "", " ", None, "Tue Foo 25 10:02:50 -0700 2017",
         "2015-03-02\n"],
        dates.added_month,
    )
    assert got == ["2017-07", "2015-03", None, None, None, None, None]


def test_unit_hash_matches_md5_prefix(spark):
    import hashlib

    df = spark.createDataFrame([("u1", "b1"), ("ü", "9")], "user_id string, book_id string")
    got = [r[0] for r in df.select(hashing.unit_hash("sample", 42, "user_id", "book_id")).collect()]
    want = [int(hashlib.md5(f"sample:42:{u}:{b}".encode()).hexdigest()[:8], 16) / 2**32 for u, b in [("u1", "b1"), ("ü", "9")]]
    assert got == want


def test_collapse_whitespace(spark):
    got = col_values(spark, [None, "   ", " a \n\t b  ", "x"], text.collapse_whitespace)
    assert got == ["", "", "a b", "x"]
