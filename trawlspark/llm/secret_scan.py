"""Scanning texts for secrets, with a random forest against false findings.

Two patterns find everything that could be a key, a token or a password: long
runs of letters, digits and a few signs that hold a digit, and whatever is
quoted or assigned after a word such as password or key.  Most of these are
harmless (checksums, numbers, identifiers), so a random forest trained on
labelled findings decides from the candidate's length, how often its characters
change kind, how much of it is made of dictionary words, the path of the text
and the words beside it.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 12
#: Words beside a candidate that are looked at, on either side.
BESIDE = 3
DICTIONARY_WORDS, COUNTED_WORDS = 300, 20_000
WHITE = r"[\x20\x09-\x0D]+"
RUN = rf"[A-Za-z0-9+/_\-]{{{LEAST_LENGTH},}}={{0,2}}"
#: A run is looked at only from its first sign, so that a long one without a digit is read once.
CANDIDATE = rf"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*+[0-9]){RUN}"
#: What is quoted or assigned after a word that announces a secret: to the closing quote of the line,
#: or to the next white space without closing punctuation.  Any sign may occur; eight characters are enough.
ASSIGNED = (r"(?i)((?<![\w\-])(?>[\w\-]*?(?:passw|passphrase|passcode|pwd|secret|token|key|credential))[\w\-]*+[\"'\])\\]*+\s*+"
            r"(?:(?:=>|:=|[=:>])\s*+)?+)"
            r"(?:\"(?![^\n]{0,7}?(?<!\\)\")([^\n]{8,}?)(?<!\\)\"|'(?![^\n]{0,7}?(?<!\\)')([^\n]{8,}?)(?<!\\)'"
            r"|(?<=[=:>][ \t]{0,9})([^\s\"']\S{6,}[^\s.,;)\]}>\"']))")
#: Marks around such values while a text is taken apart; Unicode gives them no meaning of their own.
OPEN, CLOSE = "\ufdd0", "\ufdd1"
#: Parts of paths where keys are usually made up or generated.
HARMLESS_PATHS = r"(?i)(test|example|sample|mock|fixture|doc|lock|vendor|dist)"
TREES, DEPTH, SEED = 30, 8, 17


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """``doc_id, path, place, candidate, before, after`` of everything that could be a secret.

    ``place`` is the number of the word in which the candidate begins, from 0; a
    word without spaces, such as compact JSON, may hold several.
    ``before`` and ``after`` are the words beside it, those parts of the same
    word included.
    """
    text = docs[text_col].cast("string")
    marked = F.regexp_replace(F.translate(text, OPEN + CLOSE, "\ufffd\ufffd"), ASSIGNED, f"$1{OPEN}$2$3$4{CLOSE}")
    words = (docs.where((text.rlike("[0-9]") & text.rlike(CANDIDATE)) | text.rlike(ASSIGNED))
             .select(docs[id_col].alias("doc_id"), docs[path_col].cast("string").alias("path"),
                     F.split(text, WHITE).alias("words"), marked.alias("marked")))
    found = words.select("doc_id", "path", "words", F.explode(F.concat(_runs(), _assigned())).alias("found")).select(
        "doc_id", "path", "words", "found.*")
    parts = F.split("candidate", WHITE)
    word, head = F.get("words", F.col("place")), F.get(parts, F.lit(0))
    last_word, tail = F.get("words", F.col("last")), F.element_at(parts, -1)
    first = F.greatest(F.col("place") - BESIDE, F.lit(0))
    return found.select(
        "doc_id", "path", "place", "candidate",
        F.concat(F.slice("words", first + 1, F.col("place") - first),
                 F.array(F.left(word, F.instr(word, head) - 1))).alias("before"),
        F.concat(F.array(F.substring(last_word, F.instr(last_word, tail) + F.length(tail), F.length(last_word))),
                 F.slice("words", F.col("last") + 2, F.lit(BESIDE))).alias("after"))


def _runs() -> Column:
    """Runs that hold a digit, each with the number of its word as the first and the last."""
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i).rlike(CANDIDATE))
    return F.flatten(F.transform(places, lambda i: F.transform(
        F.regexp_extract_all(F.get("words", i), F.lit(CANDIDATE), F.lit(0)),
        lambda run: F.struct(i.alias("place"), i.alias("last"), run.alias("candidate")))))


def _assigned() -> Column:
    """Marked values with the numbers of their first and last words, those left out that are such runs."""
    def places(mark: str) -> Column:
        return F.flatten(F.transform(F.split("marked", WHITE), lambda word, i: F.array_repeat(
            i, F.regexp_count(word, F.lit(mark)))))

    values = F.regexp_extract_all("marked", F.lit(f"{OPEN}([^{CLOSE}]*){CLOSE}"), F.lit(1))
    found = F.arrays_zip(places(OPEN), places(CLOSE), values).cast(
        "array<struct<place: int, last: int, candidate: string>>")
    return F.filter(found, lambda value: ~value["candidate"].rlike(f"^{CANDIDATE}$"))


def dictionary(docs: DataFrame, text_col: str = "text") -> list[str]:
    """The most frequent words of four to eight letters in all texts.

    The counts come from a sketch of fixed size, so no table of words is shuffled.
    """
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(docs[text_col].cast("string")),
                                                       F.lit(r"\b[a-z]{4,8}\b"), F.lit(0))).alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {DICTIONARY_WORDS}, {COUNTED_WORDS})").alias("top")).first().top
    return [row["item"] for row in top or []]


def _changes(text: Column) -> Column:
    """How many runs of one kind of character a text has."""
    kinds = text
    for pattern, kind in (("[a-z]+", "a"), ("[A-Z]+", "B"), ("[0-9]+", "1"), ("[^aB1]+", "-")):
        kinds = F.regexp_replace(kinds, pattern, kind)
    return F.length(kinds)


def described(found: DataFrame, words: list[str]) -> DataFrame:
    """``found`` with the columns that the forest decides on."""
    text, size = F.col("candidate"), F.length("candidate")
    known = "|".join(sorted(words, key=len, reverse=True)) or "(?!)"
    beside = F.concat(F.transform("before", lambda w: F.concat(F.lit("<"), F.lower(w))),
                      F.transform("after", lambda w: F.concat(F.lit(">"), F.lower(w))))
    vowels = F.regexp_count(text, F.lit("(?i)[bcdfghjklmnpqrstvwxz][aeiou]"))
    return found.withColumns({
        "size": size.cast("double"),
        "changes": _changes(text) / size,
        "syllables": vowels / size,
        "digits": F.regexp_count(text, F.lit("[0-9]")) / size,
        "distinct_characters": F.size(F.array_distinct(F.split(text, ""))) / size,
        "dictionary_share": 1 - F.length(F.regexp_replace(F.lower(text), known, "")) / size,
        "harmless_path": F.coalesce(F.col("path").rlike(HARMLESS_PATHS), F.lit(False)).cast("double"),
        "path_depth": F.coalesce(F.size(F.split("path", "/")), F.lit(0)).cast("double"),
        "beside": beside})


NUMBERS = ("size", "changes", "syllables", "digits", "distinct_characters", "dictionary_share", "harmless_path",
           "path_depth")


def train_forest(findings: DataFrame, words: list[str]) -> PipelineModel:
    """A forest from labelled findings: the columns of ``candidates`` and ``is_secret``."""
    steps = [HashingTF(inputCol="beside", outputCol="beside_hashed", numFeatures=128, binary=True),
             VectorAssembler(inputCols=[*NUMBERS, "beside_hashed"], outputCol="features"),
             RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=TREES, maxDepth=DEPTH,
                                    seed=SEED)]
    rows = described(findings.where("is_secret is not null"), words).withColumn(
        "label", F.col("is_secret").cast("double"))
    return Pipeline(stages=steps).fit(rows)


def scan_secrets(docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str = "source") -> DataFrame:
    """Every candidate in ``docs`` with the forest's verdict.

    ``doc_id, place, length, preview, digest, probability, is_secret``: the
    candidate itself isn't repeated; ``preview`` shows its first four
    characters and ``digest`` is its SHA-256, by which copies are recognised.  Null and
    empty texts have no candidates, repeated rows are reported each, and a text
    of any length is scanned whole.
    """
    words = dictionary(docs, text_col)
    model = train_forest(findings, words)
    judged = model.transform(described(candidates(docs, id_col, text_col, path_col), words))
    chance = vector_to_array("probability")[1]
    return judged.select("doc_id", "place", F.length("candidate").alias("length"),
                         F.left("candidate", F.lit(4)).alias("preview"), F.sha2("candidate", 256).alias("digest"),
                         chance.alias("probability"), (chance >= 0.5).alias("is_secret"))
