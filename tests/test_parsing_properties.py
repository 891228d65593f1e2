"""Label and number parsing agree with a plain-Python model on generated text."""

import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattline.functions.values import mwh_from_text, plant_id_from_label

SPACE = " \t\n\x0b\f\r"
LABEL_CHARS = "-0123456789ABİıçş " + "\t"
NUMBER_CHARS = "-0123456789.,na/fi \t"


def model_plant_id(label):
    if label is None:
        return None
    text = label.strip(SPACE)
    match = re.search(r"-([0-9]+)\Z", text)
    if not match:
        return None
    value = int(match.group(1))
    return value if value < 2 ** 63 else None


def model_mwh(total):
    text = (total or "").strip(SPACE)
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]{0,3})?", text):
        return Decimal("0.000")
    value = Decimal(text)
    if abs(value) >= Decimal(10) ** 15:
        return Decimal("0.000")
    return value.quantize(Decimal("0.001"))


labels = st.one_of(st.none(), st.text(alphabet=LABEL_CHARS, max_size=14))
numbers = st.one_of(st.none(), st.text(alphabet=NUMBER_CHARS, max_size=10))


@settings(max_examples=15, deadline=None)
@given(st.lists(labels, min_size=1, max_size=60))
def test_label_parsing_matches_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "l string")
    got = [r[0] for r in df.select(plant_id_from_label(F.col("l"))).collect()]
    assert got == [model_plant_id(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=60))
def test_number_parsing_matches_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(mwh_from_text(F.col("t"))).collect()]
    assert got == [model_mwh(v) for v in values]
