"""Find credentials in texts: a loose pattern proposes, a random forest removes false positives.

Every value assigned to a credential's name is a candidate, and so are bodies of private keys,
passwords in addresses, bearer tokens and every run of at least eight characters that could be a key and holds a digit; single dots
do not end a run, so a dotted token is one candidate.  The forest judges its length, how often the kind of character changes,
how much of it known words cover, whether it is part of a path, and the words beside
it.  It learns from labelled findings; ``label_by_format`` labels those candidates
that their issued format or their assignment settles.
"""

from __future__ import annotations

import functools
import operator

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.session import saved

_NAMED = r"""(?i:passw(?:or)?d|pwd|secret|token|key|credential)\w{0,20}["']?[ \t]{0,3}[=:][ \t]{0,3}"""
#: A quoted value up to its closing quote, any other up to a space or quote, without punctuation at its end.
_ASSIGNED_VALUE = (
    r"""(?<=[=: \t"'])(?<=[=:][ \t]{0,3}["']?)(?:"""
    rf"""(?<={_NAMED}")[^"\r\n]++(?=")|(?<={_NAMED}')[^'\r\n]++(?=')|(?<={_NAMED}["']?)"""
    r"""(?:[^\s"'.,;:)\]}>]|(?<=\w)["'](?=\w)|[.,;:)\]}>]++(?![\s"']|$))++)""")
_KEY_RUN = (r"(?<![A-Za-z0-9+/_-]\.{0,2})(?=[A-Za-z+/_-]*+(?:\.{1,2}+[A-Za-z+/_-]++)*+\.{0,2}+[0-9])"
            r"(?=[A-Za-z0-9+/_.-]{7}[A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:\.{1,2}+[A-Za-z0-9+/_-]++)*+")
#: The body of a private key, the password in an address, and the token of an authorization header.
#: The last character before each is tested first, as looking further back at every position is slow.
_PLACED = (r"(?<=-)(?<=PRIVATE KEY-----)[A-Za-z0-9+/=\s]++(?=-----END)"
           r"|(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s:/@]++(?=@)|(?<=[ ])(?<=(?i:bearer)[ ])[A-Za-z0-9._~+/=-]{20,}+")
CANDIDATE = f"{_PLACED}|{_ASSIGNED_VALUE}|{_KEY_RUN}"
#: What stands before such values.
PLACE = r"PRIVATE KEY-----$|://[^\s:/@]*:$|(?i)bearer $"
#: Formats that providers document for the keys they issue.
ISSUED = (r"(^|\.)((AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}"
          r"|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+)($|\.)")
CREDENTIAL_WORD = r"(?i)(passw(or)?d|pwd|secret|token|api.?key|access.?key|private.?key|bearer|credential)"
ASSIGNED = r"""(?i)(passw(or)?d|pwd|secret|token|key|credential)\w*["']?\s*[=:]\s*["']?$"""
PASSWORD = r"""(?i)(passw(or)?d|pwd)\w*["']?\s*[=:]\s*["']?$"""
#: Characters on both sides that are taken as neighbours.
BESIDE = 40
#: Labelled findings that the forest is fitted on at most, and its size.
FIT_ROWS, TREES, DEPTH = 20_000, 30, 8
#: Findings that a word must stand beside to count as known.
KNOWN_WORD = 3
REPLACEMENT = "[SECRET]"

_KEY = ["doc_id", "text_key"]
FEATURES = ["length", "digits", "upper", "changes", "distinct", "longest_word", "hexadecimal", "known", "path",
            "assigned", "quoted", "credential_word", "other_words"]


def find_candidates(documents: DataFrame) -> DataFrame:
    """All candidates: ``doc_id, text_key, number`` (from 0 in its text), ``start, value, before, after``."""
    sides = F.transform(F.split("text", CANDIDATE, -1), lambda part: F.struct(
        F.length(part).alias("length"), F.substring(part, 1, BESIDE).alias("first"),
        F.substring(part, -BESIDE, BESIDE).alias("last")))
    found = documents.where(F.col("text").rlike(CANDIDATE)).select(
        F.col("doc_id"), F.xxhash64("text").alias("text_key"),
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("value"), sides.alias("left")).dropDuplicates(_KEY)
    # One small row for each candidate, as a text may hold very many.
    each = (found.withColumn("right", F.expr("slice(left, 2, size(value))"))
            .withColumn("left", F.expr("slice(left, 1, size(value))"))
            .select(*_KEY, F.posexplode(F.arrays_zip("value", "left", "right")).alias("number", "c"))
            .select(*_KEY, "number", "c.*"))
    in_text = Window.partitionBy(*_KEY).orderBy("number")
    up_to = F.sum(F.col("left.length") + F.length("value")).over(in_text)
    before = F.concat(F.coalesce(F.lag("value").over(in_text), F.lit("")), "left.last")
    return each.select(*_KEY, "number", (up_to - F.length("value")).cast("int").alias("start"), "value",
                       F.substring(before, -BESIDE, BESIDE).alias("before"), F.col("right.first").alias("after"))


def _share(pattern: str) -> Column:
    return F.regexp_count("value", F.lit(pattern)) / F.length("value")


def describe(candidates: DataFrame) -> DataFrame:
    """Add the columns ``FEATURES`` to candidates with ``value, before, after``.

    A word is known if it stands beside ``KNOWN_WORD`` candidates of the table.
    """
    words = F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"(?U)\b\p{L}{4,}\b"), F.lit(0))
    known = (candidates.select(F.explode(F.array_distinct(words)).alias("word")).groupBy("word").count()
             .where(F.col("count") >= KNOWN_WORD).select("word"))
    values = candidates.select("value").distinct()
    parts = F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{4,}"), F.lit(0))
    covered = (values.select("value", F.explode(parts).alias("word")).join(known, "word")
               .groupBy("value").agg(F.sum(F.length("word")).alias("covered")))
    longest = F.array_max(F.transform(F.regexp_extract_all("value", F.lit("[A-Za-z]+"), F.lit(0)), F.length))
    return candidates.join(covered, "value", "left").withColumns({
        "length": F.length("value"), "digits": _share("[0-9]"), "upper": _share("[A-Z]"),
        "changes": _share("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"),
        "distinct": F.size(F.array_distinct(F.split("value", ""))) / F.length("value"),
        "longest_word": F.coalesce(longest, F.lit(0)), "hexadecimal": F.col("value").rlike("^[0-9a-f]+$").cast("int"),
        "known": F.coalesce(F.col("covered") / F.length("value"), F.lit(0.0)),
        "path": (F.col("value").contains("/") | F.col("before").rlike(r"[/.\\@]$")
                 | F.col("after").rlike(r"^[.@]\w")).cast("int"),
        "assigned": F.col("before").rlike(r"""[=:]\s*["']?$""").cast("int"),
        "quoted": F.col("before").rlike("""["']$""").cast("int"),
        "credential_word": F.col("before").rlike(CREDENTIAL_WORD).cast("int"),
        "other_words": F.size(words)}).drop("covered")


def placed() -> Column:
    """Whether a candidate stands where only a credential can stand."""
    return F.col("before").rlike(PLACE) & (F.col("after").rlike("^(@|-----END)") | (F.length("value") >= 20))


def label_by_format(candidates: DataFrame) -> DataFrame:
    """Label candidates that need no judgement, as ``label``, and drop the others.

    Keys in an issued format or place, long mixed values assigned to a credential's name and
    passwords are secrets (1).  Numbers, parts of paths and addresses, single words after a colon,
    and values without any credential word nearby that are short or mostly letters are not (0).
    """
    filler = F.lower("value").rlike(r"example|change.?me|xxxx|1234|^(none|null|true|false|str|string)$|^[$<{%]")
    mixed = (F.length("value") >= 8) & F.col("value").rlike("[A-Za-z]") & F.col("value").rlike("[0-9]")
    word = F.col("before").rlike(r":\s+$") & F.col("value").rlike(r"^\p{L}+$")
    password = F.col("before").rlike(PASSWORD)
    secret = F.col("value").rlike(ISSUED) | placed() | (
        F.col("before").rlike(ASSIGNED) & ~filler & (mixed | (password & ~word)))
    plain = ~F.col("before").rlike(CREDENTIAL_WORD) & ((F.length("value") < 16) | (_share("[0-9]") < 0.1))
    harmless = ~password & (F.col("value").rlike("^[0-9_/+.-]+$") | F.col("before").rlike(r"[/.@]$") | word | plain)
    return candidates.withColumn("label", F.when(secret, 1).when(harmless, 0)).where("label IS NOT NULL")


def fitting_sample(labelled: DataFrame) -> DataFrame:
    """At most ``FIT_ROWS`` different findings, as many of either label where there are enough.

    Copies count once, so a text that occurs often does not displace other findings.
    """
    labelled = labelled.dropDuplicates(["value", "before", "after", "label"])
    picked = [labelled.where(F.col("label") == value).orderBy(F.xxhash64("value", "before", "after"))
              .limit(FIT_ROWS // 2) for value in (0, 1)]
    return picked[0].unionByName(picked[1])


def judge(candidates: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``score``, the share of the forest's votes for a secret.

    Both tables have ``FEATURES``; ``labelled`` also has ``value, before, after, label``.  If all
    labels are equal every score is that label; without labels it is 1, so nothing is overlooked.
    """
    sample = saved(fitting_sample(labelled).select(*FEATURES, F.col("label").cast("double").alias("label")))
    seen = [r.label for r in sample.select("label").distinct().collect()]
    if len(seen) < 2:
        return candidates.withColumn("score", F.lit(float(seen[0]) if seen else 1.0))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(assembled.transform(sample))
    judged = forest.transform(assembled.transform(candidates))
    return judged.withColumn("score", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def scan_secrets(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """All candidates of all texts with their score and whether they are ``secret``.

    Takes ``doc_id`` and ``text``; other columns are ignored.  ``labelled`` holds findings with ``value, before,
    after, label`` (0 or 1); without it, those that ``label_by_format`` settles are used.
    Returns ``doc_id, text_key`` (a hash of the text), ``number, start`` (characters
    before it), ``value, before, after, score, secret``.  Repeated rows count once; null
    and empty texts have no candidates.
    """
    candidates = saved(describe(saved(find_candidates(documents))))
    known = label_by_format(candidates) if labelled is None else describe(labelled)
    judged = judge(candidates, known)
    if labelled is None:  # such places leave nothing to judge, and may be too rare to learn
        judged = judged.withColumn("score", F.when(placed(), 1.0).otherwise(F.col("score")))
    return judged.withColumn("secret", F.col("score") >= 0.5).drop(*FEATURES)


def redact_secrets(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The same documents with every secret replaced; ``n_chars``, if there is one, follows.

    All rows and columns are kept.  Only documents with candidates are shuffled.
    """
    judged = (scan_secrets(documents, labelled).groupBy(*_KEY)
              .agg(F.sort_array(F.collect_list(F.struct("number", "secret"))).alias("judged"),
                   F.bool_or("secret").alias("any")).where("any"))
    listed = [F.col(f"d.`{c}`") for c in documents.columns]
    has = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))
    same = functools.reduce(operator.and_, [
        F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")), F.xxhash64("d.text") == F.col("s.text_key")])
    held = documents.where(has).alias("d").join(judged.alias("s"), same, "left")
    values = F.regexp_extract_all("d.text", F.lit(CANDIDATE), F.lit(0))
    # The candidate before each part; zipped, so that both lists are made once for a text.
    parts = F.arrays_zip(F.concat(F.array(F.lit("")), values), F.split("d.text", CANDIDATE, -1))
    pieces = F.transform(parts, lambda part, i: F.concat(
        F.when((i > 0) & F.get(F.col("s.judged"), i - 1)["secret"], REPLACEMENT).otherwise(part["0"]), part["1"]))
    text = F.when(F.col("s.judged").isNull(), F.col("d.text")).otherwise(F.array_join(pieces, ""))
    held = held.select(*[text.alias(c) if c == "text" else x for c, x in zip(documents.columns, listed)])
    if "n_chars" in documents.columns:
        held = held.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return documents.where(~has).unionByName(held)
