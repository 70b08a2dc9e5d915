"""Finding secrets such as access tokens in texts.

Anything long enough that holds a digit is a candidate, and so is a shorter or punctuated value that a name such as
password, key, secret or token is given. A random forest then removes false positives such as
digests, ids and placeholders. It looks at the candidate's length, its character transitions, how much of it
dictionary words cover, the path it was found in and the words beside it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.session import run_folder

#: At least 20 characters of the alphabets that tokens are written in, with a digit.
LONG = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{20,}"
#: At least 4 characters without spaces or quotes just after such a name and = or :, unless they hold a long one. Outside
#: quotes, closing punctuation is not part of them.
ASSIGNED = (
    r"(?<=[=:>\"'`]|[=:>]\s|[=:>]\s\s)"
    r"(?<=(?i:passw(?:or)?d|passphrase|pwd|secret|token|key|credentials?)[\"'`]?\s{0,2}(?:=>|:=|=|:)\s{0,2}[\"'`]?)"
    rf"(?![=:>])(?![^\s\"'`]*?{LONG})"
    r"(?:(?<=[\"'`])[^\s\"'`]{4,}(?=[\"'`])|[^\s\"'`]{3,}[^\s\"'`,;.)\]}>])"
)
CANDIDATE = f"{LONG}|{ASSIGNED}"
#: Characters read on either side of a candidate.
CONTEXT = 40
#: Words that names and placeholders are made of, and keys are not.
DICTIONARY = (
    "access account admin api application auth backup bucket build cache change client cluster code config content "
    "data default demo deploy design document dummy email example file final group header image index item key "
    "license line list local login main message model name network number order page password path placeholder "
    "product profile project public query release report request response sample search secret section server "
    "service session setting source staging storage system table template test text token update user value version your"
).split()
#: Words that stand after a colon in prose.
PROSE = (
    "always answer because before between children country everything important information morning never nothing people "
    "practice required river simple something string there whether winter without yellow"
).split()
NAMES_SECRET = r"(?i)(token|secret|passw|passphrase|pwd|api.?key|access.?key|auth|bearer|credential|private)[^\n]{0,12}$"
NAMES_OTHER = r"(?i)(sha\d*|md5|commit|hash|digest|checksum|uuid|revision|etag|build|order|example|image)[^\n]{0,12}$"
FEATURES = ["length", "transitions", "vowel_turns", "distinct", "covered", "digits", "symbols", "quiet_path", "named_secret", "named_other", "assigned"]


def with_features(found: DataFrame) -> DataFrame:
    """Adds the columns ``FEATURES`` to findings of ``candidate``, ``before``, ``after`` and ``path``."""
    low, size = F.lower("candidate"), F.length("candidate").cast("double")
    of = lambda pattern, text: F.regexp_count(text, F.lit(pattern)) / size
    return found.withColumns(
        {
            "length": size,
            "transitions": of(r"(?<=[a-zA-Z])(?=[0-9])|(?<=[0-9])(?=[a-zA-Z])|(?<=[a-z])(?=[A-Z])", F.col("candidate")),
            "vowel_turns": of(r"(?<=[aeiou])(?=[b-df-hj-np-tv-z])", low),
            "distinct": F.size(F.array_distinct(F.split("candidate", ""))) / size,
            "covered": 1 - F.length(F.regexp_replace(low, "|".join(DICTIONARY), "")) / size,
            "digits": of("[0-9]", F.col("candidate")),
            "symbols": of("[^A-Za-z0-9]", F.col("candidate")),
            "quiet_path": F.coalesce(F.col("path").rlike(r"(?i)test|example|sample|docs?/|\.lock$"), F.lit(False)).cast("double"),
            "named_secret": F.col("before").rlike(NAMES_SECRET).cast("double"),
            "named_other": F.col("before").rlike(NAMES_OTHER).cast("double"),
            "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double"),
        }
    )


def labelled_findings(spark: SparkSession, rows: int = 4000) -> DataFrame:
    """Findings with ``label`` 1 for secrets, made by rule for training: half tokens, half what is mistaken for them."""
    digest = lambda salt: F.sha2(F.concat("id", F.lit(salt)).cast("string"), 256)
    pick = lambda salt, *values: F.element_at(F.array(*map(F.lit, values)), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(values))) + 1).cast("int"))
    base64 = F.regexp_replace(F.base64(F.unhex(digest("b"))), "=+$", "")
    words = F.concat_ws("-", *(pick(f"w{i}", *DICTIONARY) for i in range(4)), F.pmod("id", F.lit(1000)).cast("string"))
    uuid = F.regexp_replace(F.substring(digest("u"), 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    letters = F.regexp_replace(F.base64(F.unhex(digest("s"))), "[^A-Za-z0-9]", "")
    piece = lambda at, n: F.substring(letters, at, n)
    mark = lambda salt: pick(salt, ".", "-", "!", "#", "@", "$", "_", "%")
    # The second half of the kinds are values given to a name; only they themselves tell secrets from others.
    kind = F.pmod(F.col("id"), F.lit(16))
    secret, given = kind % 8 < 4, kind >= 8
    candidate = (
        F.when(kind == 0, F.substring(digest("h"), 1, 40)).when(kind == 1, base64)
        .when(kind == 2, F.upper(F.substring(digest("k"), 1, 32))).when(kind == 3, F.concat(F.lit("pk_"), F.substring(base64, 1, 24)))
        .when(kind == 4, F.substring(digest("c"), 1, 40)).when(kind == 5, uuid).when(kind == 6, words)
        .when(kind == 7, F.concat(pick("x", "your-", "example_", "sample-"), pick("y", "token", "secret", "key"), F.lit("-1234567890")))
        .when(kind == 8, F.substring(letters, F.lit(1), pick("l", 8, 10, 12, 16, 18)))
        .when(kind == 9, F.concat(piece(1, 3), mark("m1"), piece(4, 4), mark("m2"), piece(8, 4), mark("m3"), piece(12, 5), mark("m4"), piece(17, 4)))
        .when(kind == 10, F.concat(F.initcap(pick("w", *DICTIONARY, *PROSE)), mark("m1"), piece(1, 4), F.pmod("id", F.lit(97)).cast("string")))
        .when(kind == 11, F.concat(piece(1, 4), mark("m1"), piece(5, 5)))
        .when(kind == 12, pick("w", *DICTIONARY, *PROSE))
        .when(kind == 13, F.concat(pick("w1", *DICTIONARY, *PROSE), pick("j", ".", "_", "-", "/"), pick("w2", *DICTIONARY, *PROSE)))
        .when(kind == 14, pick("h", "changeme", "********", "xxxxxxxx", "${TOKEN}", "<password>", "{{secret}}", "None", "null", "true", "os.environ", "12345"))
        .otherwise(F.initcap(pick("w", *PROSE)))
    )
    names = F.when(secret | given, pick("n", "token", "api_key", "secret", "password", "auth", "TOKEN", "access key", "pwd", "passphrase")).otherwise(
        pick("o", "commit", "sha256", "digest", "uuid", "image", "file", "order", "see")
    )
    joint = F.when(given, pick("g", ' = "', ": ", "=", " = '")).otherwise(pick("q", ' = "', ": ", "=", " ", " = '"))
    before = F.concat(pick("p", "the ", "and then ", "", "set "), names, joint)
    path = F.when(secret | given, pick("r", "src/app", "deploy/env", "notes", "web")).otherwise(pick("s", "docs/api", "test/unit", "web", "notes"))
    return spark.range(rows).select(
        candidate.alias("candidate"), before.alias("before"), F.lit('"').alias("after"), path.alias("path"),
        secret.cast("double").alias("label"),
    )


def train(labelled: DataFrame, trees: int = 30, depth: int = 6) -> RandomForestClassificationModel:
    """A random forest over labelled findings; the table is small and kept in one partition.

    The forest is stored and read back, so that nothing of its training travels with it to the executors.
    """
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(labelled.coalesce(1)))
    path = run_folder(labelled.sparkSession, "secret-forest")
    RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1).fit(rows.select("features", "label")).save(path)
    return RandomForestClassificationModel.load(path)


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Every candidate with its number in the text and the text on both sides of it."""
    found = docs.select(
        "doc_id", "text", F.col(path).alias("path"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("_found")
    ).where(F.size("_found") > 0)
    # What the candidates split the text into are the texts between them.
    parts = found.select("doc_id", "path", "_found", F.split("text", CANDIDATE, -1).alias("_between"))
    each = parts.select("doc_id", "path", "_between", F.posexplode("_found").alias("at", "candidate"))
    return each.select(
        "doc_id", "path", "at", "candidate",
        F.right(F.get("_between", F.col("at")), F.lit(CONTEXT)).alias("before"),
        F.left(F.get("_between", F.col("at") + 1), F.lit(CONTEXT)).alias("after"),
    )


def find_secrets(docs: DataFrame, model: RandomForestClassificationModel, path: str = "source", threshold: float = 0.5) -> DataFrame:
    """The secrets in ``docs``: ``doc_id``, ``at`` (the candidate's number in its text), ``candidate`` and ``score``.

    ``path`` names the column that says where a text comes from; it may hold nulls. Null and empty texts have no
    secrets. Repeated rows and repeated secrets are reported each.
    """
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(candidates(docs, path)))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(rows).select("doc_id", "at", "candidate", score.alias("score")).where(F.col("score") >= threshold)
