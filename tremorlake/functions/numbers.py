"""Reading numbers from text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"


def number(text: Column) -> Column:
    """Text as a double if it is a decimal number, white space around it aside; else null.

    Spark's own cast also takes forms that are no numbers in these files, such as 1d, NaN and inf.
    None of them begins with a sign, point or digit, ends with a digit and has no x, so texts that do
    are cast as they are, which is much quicker than matching each of them.
    """
    plain = text.between("+", ":") & F.substring(text, -1, 1).between("0", "9") & ~text.contains("x") & ~text.contains("X")
    return F.when(plain, text.try_cast("double")).otherwise(F.regexp_extract(text, DECIMAL, 1).try_cast("double"))
