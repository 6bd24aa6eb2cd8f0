"""Column helpers against plain-Python references, with generated odd inputs."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ferry.functions.booleans import FALSE_WORDS, TRUE_WORDS, boolean_text_invalid, parse_boolean_text
from ferry.functions.templates import render_template
from ferry.operators.rows import part_of


def py_template(comment, column):
    out, placeholder, i = [], False, 0
    while i < len(comment):
        two = comment[i:i + 2]
        if two == "%%":
            out.append("%")
            i += 2
        elif two in ("%I", "%s"):
            out.append(f"`{column}`")
            placeholder = True
            i += 2
        else:
            out.append(comment[i])
            i += 1
    return "".join(out) if placeholder else None


@given(st.text(alphabet="%Is abc()'_", max_size=30))
def test_template_rendering(comment):
    assert render_template(comment, "col") == py_template(comment, "col")


def test_template_examples():
    assert render_template("lower(trim(%s))", "status") == "lower(trim(`status`))"
    assert render_template("Clerk notes, 100%% free text", "memo") is None
    assert render_template("%%s is literal", "x") is None
    assert render_template(None, "x") is None


spelling = st.sampled_from(list(TRUE_WORDS + FALSE_WORDS) + ["x", "?", "", "maybe", "tru", "0 0"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(spelling, st.sampled_from(["", " ", "  ", "\t"]), st.booleans()), max_size=12))
def test_boolean_text(spark, rows):
    texts = [pad + (w.upper() if up else w) + pad for w, pad, up in rows] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [(r.v, r.bad) for r in df.select(parse_boolean_text(F.col("t")).alias("v"),
                                           boolean_text_invalid(F.col("t")).alias("bad")).collect()]
    want = []
    for t in texts:
        n = None if t is None else t.strip().lower()
        v = True if n in TRUE_WORDS else False if n in FALSE_WORDS else None
        want.append((v, t is not None and v is None))
    assert got == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=30),
       st.integers(min_value=1, max_value=9))
def test_parts_are_non_negative_remainders(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k BIGINT")
    got = [r.p for r in df.select(part_of("k", parts).alias("p")).collect()]
    assert got == [k % parts for k in keys]
