"""Per-row rules as native column expressions: identity numbers and amounts in words.

Both are written with Spark's higher-order functions (``aggregate`` over the digits), so
they run inside the JVM with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Verdicts of the identity-number check.
ID_VALID, ID_BAD_LENGTH, ID_BAD_FORMAT, ID_BAD_CHECK = "valid", "bad_length", "bad_format", "bad_check"

# Layout: six digits not starting with 0, a year 1800-2099, month 01-12, day 01-31,
# three digits, then a digit, X or x.
ID_LAYOUT = r"^[1-9][0-9]{5}(18|19|20)[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])[0-9]{3}[0-9Xx]$"


def id_check_char(first17: Column) -> Column:
    """The check character of 17 digits: digit i (1..17) weighs 2^(18-i) mod 11, and the
    check value is (12 - sum mod 11) mod 11, with 10 written X."""
    total = F.aggregate(
        F.sequence(F.lit(1), F.lit(17)), F.lit(0).cast("long"),
        lambda acc, i: acc + F.substring(first17, i, 1).cast("long")
        * F.pmod(F.pow(F.lit(2), F.lit(18) - i).cast("long"), F.lit(11)).cast("long"))
    value = F.pmod(F.lit(12) - F.pmod(total, F.lit(11)), F.lit(11))
    return F.when(value == 10, F.lit("X")).otherwise(value.cast("string"))


def id_card_verdict(col: Column) -> Column:
    """Verdict of one identity number: NULL for NULL; after trimming spaces, the first
    failure of length, layout and check character, else 'valid'.  A lower-case x never
    matches the check character, and day 31 passes in any month."""
    t = F.trim(col)
    return (F.when(col.isNull(), F.lit(None).cast("string"))
            .when(F.length(t) != 18, F.lit(ID_BAD_LENGTH))
            .when(~t.rlike(ID_LAYOUT), F.lit(ID_BAD_FORMAT))
            .when(F.substring(t, 18, 1) != id_check_char(F.substring(t, 1, 17)), F.lit(ID_BAD_CHECK))
            .otherwise(F.lit(ID_VALID)))


# Chinese financial numerals for 0-9 and the units inside a four-digit group (ones, tens,
# hundreds, thousands).
CN_DIGITS = "零壹贰叁肆伍陆柒捌玖"
CN_PLACE_UNITS = ["", "拾", "佰", "仟"]


def amount_in_words(amount: Column) -> Column:
    """An amount in Chinese financial numerals.

    Rounded half-up to cents.  Each non-zero digit takes its place unit inside its
    four-digit group.  Every second group ends with 万 when it has a non-zero digit, and
    the groups between them with 亿 when any digit so far is non-zero (10^12 is 壹万亿).  A run of
    zeros between non-zero digits gives one 零 and trailing zeros give nothing.  Then
    元整 without cents, else 元 and the non-zero 角 and 分 digits.  Zero is 零元整;
    negatives start with 负.
    """
    rounded = F.round(amount.cast("decimal(38,6)"), 2)
    absval = F.abs(rounded)
    whole = F.floor(absval).cast("decimal(38,0)").cast("string")
    cents = F.lpad(((absval - F.floor(absval)) * 100).cast("int").cast("string"), 2, "0")
    digits = F.transform(F.split(whole, ""), lambda d: d.cast("int"))
    n = F.size(digits)
    names = F.split(F.lit(CN_DIGITS), "")
    places = F.array(*[F.lit(u) for u in CN_PLACE_UNITS])
    init = F.struct(F.lit("").alias("out"), F.lit(False).alias("zero"), F.lit(False).alias("seen"),
                    F.lit(False).alias("grp"))

    def step(acc: Column, i: Column) -> Column:
        d = F.element_at(digits, i + 1)
        place = n - 1 - i
        unit = F.element_at(places, F.pmod(place, F.lit(4)) + 1)
        nonzero = d != 0
        out = F.when(nonzero, F.concat(acc["out"], F.when(acc["zero"] & acc["seen"], F.lit("零")).otherwise(F.lit("")),
                                       F.element_at(names, d + 1), unit)).otherwise(acc["out"])
        grp = acc["grp"] | nonzero
        group_end = F.pmod(place, F.lit(4)) == 0
        group = F.floor(place / 4).cast("int")
        named = F.when(F.pmod(group, F.lit(2)) == 1, grp).otherwise(acc["seen"] | nonzero)
        gunit = F.when(group == 0, F.lit("")).when(F.pmod(group, F.lit(2)) == 1, F.lit("万")).otherwise(F.lit("亿"))
        out = F.when(group_end & named, F.concat(out, gunit)).otherwise(out)
        return F.struct(out.alias("out"),
                        F.when(nonzero, F.lit(False)).otherwise(acc["zero"] | ~nonzero).alias("zero"),
                        (acc["seen"] | nonzero).alias("seen"),
                        F.when(group_end, F.lit(False)).otherwise(grp).alias("grp"))

    folded = F.aggregate(F.sequence(F.lit(0), n - 1), init, step)["out"]
    int_words = F.when(folded == "", F.lit("零")).otherwise(folded)
    jiao = F.substring(cents, 1, 1).cast("int")
    fen = F.substring(cents, 2, 1).cast("int")
    tail = F.when((jiao == 0) & (fen == 0), F.lit("元整")).otherwise(F.concat(
        F.lit("元"), F.when(jiao != 0, F.concat(F.element_at(names, jiao + 1), F.lit("角"))).otherwise(F.lit("")),
        F.when(fen != 0, F.concat(F.element_at(names, fen + 1), F.lit("分"))).otherwise(F.lit(""))))
    sign = F.when(rounded < 0, F.lit("负")).otherwise(F.lit(""))
    return F.when(amount.isNotNull(), F.concat(sign, int_words, tail))


# Characters allowed in client text: CJK U+4E00-U+9FA5, ASCII letters and digits, and
# these marks: [ ] - _ + { } : ： “ < > ` ? ! — · ~ @ # $ % ^ & * ( ) 、 ， 。 ； ‘ 【 】 ！ ￥ … （ ） "
ALLOWED_TEXT = r'^[\x{4E00}-\x{9FA5}A-Za-z0-9\[\]\-_+{}:：“<>`?!—·~@#$%^&*()、，。；‘【】！￥…（）"]+\z'
