import pytest
from pyspark.sql import functions as F

from cellstream.functions import (decode_text, java_split,
                                   valid_utf8)

# Expected tokens follow Java's String.split with a one-character separator.
SPLITS = [
    (" ", "a b a", ["a", "b", "a"]),
    (" ", "a  b", ["a", "", "b"]),
    (" ", " a", ["", "a"]),
    (" ", "a b  ", ["a", "b"]),
    (" ", "   ", []),
    (" ", "", [""]),
    (" ", "A a.", ["A", "a."]),
    (" ", "a\tb\nc", ["a\tb\nc"]),
    ("\n", "x\ny\n", ["x", "y"]),
    ("\n", "x\n\ny", ["x", "", "y"]),
    ("\n", "\n", []),
    ("\n", "x\r\ny", ["x\r", "y"]),
]


def java_like_split(text, sep):
    parts = text.split(sep)
    if text == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("sep,text,expected", SPLITS)
def test_java_split_cases(spark, sep, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(java_split(F.col("s"), sep).alias("t")).first().t
    assert got == expected


def test_java_split_exhaustive_small_strings(spark):
    import itertools
    alphabet = ["a", " ", "\n", "\r"]
    strings = ["".join(p) for n in range(5) for p in itertools.product(alphabet, repeat=n)]
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    for sep in (" ", "\n"):
        rows = df.select("s", java_split(F.col("s"), sep).alias("t")).collect()
        assert all(r.t == java_like_split(r.s, sep) for r in rows), sep


def test_null_text_splits_to_nothing(spark):
    df = spark.createDataFrame([(None,)], "s string")
    assert df.select(F.explode(java_split(F.col("s"), " "))).count() == 0


# Byte strings below are made up for the test, several deliberately invalid UTF-8.
BYTES = [b"a\xffb", b"\xe2\x82", b"\xe2\x82a", b"\xf0\x9f\x98", b"\xc0\xaf", b"\xed\xa0\x80",
         b"\xf4\x90\x80\x80", b"ok\xc3\xa9", b"\xe0\x80\x80", b"\xc3", b"\x80\x80", b"", "日本 😀".encode()]


def test_decode_matches_unicode_replacement(spark):
    df = spark.createDataFrame([(b,) for b in BYTES], "b binary")
    rows = df.select("b", decode_text(F.col("b")).alias("t"), valid_utf8(F.col("b")).alias("v")).collect()
    for r in rows:
        raw = bytes(r.b)
        assert r.t == raw.decode("utf-8", "replace")
        try:
            raw.decode("utf-8")
            ok = True
        except UnicodeDecodeError:
            ok = False
        assert r.v == ok


# JSON payloads below are made up for the test.
READINGS = [
    ('{"cNum":"a","portid":"p","data":1.5}', ("a", "p", 1.5)),
    ('{ "portid" : " p", "data" : 2e3, "cNum" : "A", "unit":"x"}', ("A", " p", 2000.0)),
    ('{"cNum":"a","portid":"p","data":12}', ("a", "p", 12.0)),
    ('{"cNum":"a","portid":"p","data":"1.5"}', None),
    ('{"cNum":"a","portid":"p","data":null}', None),
    ('{"cNum":"a","portid":"p"}', None),
    ('{"cNum":5,"portid":"p","data":1}', None),
    ('{"cnum":"a","portid":"p","data":1}', None),
    ('{"cNum":"a","portid":"p","data":1.5', None),
    ('{"cNum":"a","portid":"p","data":true}', None),
    ('{"cNum":"a","portid":"p","data":1} x', None),
    ('{"cNum":"a","portid":"p","data":1}{"x":1}', None),
    ('{"cNum":"a","portid":"p","data":1} junk }', None),
    ('[1]', None),
    ('', None),
    ('\r\n\t {"cNum":"a","portid":"p\\n","data":1} \n', ("a", "p\n", 1.0)),
    ('{"cNum":"a","portid":"p","data":1}\u2028', None),
    ('{', None),
    ('{"cNum":"[a]","portid":"p","data":1,"x":[{}]}', ("[a]", "p", 1.0)),
    ('{"cNum":"a","portid":"p","data":1}] {"x":1}', None),
    ('{"cNum":"a","portid":"p","data":1},{"x":1}', None),
    ('{"cNum":"a","portid":"p","data":1},"x":{"y":1}', None),
]
