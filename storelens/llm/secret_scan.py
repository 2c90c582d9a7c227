"""Secrets in text: long tokens and named credentials, judged by a random forest trained on labelled findings.

Most long tokens are hashes, identifiers or sample values.  The forest tells
them from live credentials by the token's length, how often its kind of
character changes, how much of it dictionary words cover, the path of the file,
and the words beside it.  Everything runs as DataFrame operations in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.settle import settle

MIN_LENGTH = 16  # of tokens that no credential's name introduces
MAX_FINDINGS = 20_000
CHARACTERS = r"A-Za-z0-9_+/.~-"
# A run of token characters, with the "=" that pad it but not one that assigns, and what parts it from the next.
RUN = r"([{0}]+(?:={{1,2}}(?![={0}]|[\"'][{0}]))?)([^{0}]*)".format(CHARACTERS)
# The name at the end of a text that assigns what follows, with the text reversed: the
# search then ends after a few characters, however long the text is.
ASSIGNED = r"^[\"'\[{(]*>?[:=]+\s?[\"'\])]*([\w.-]+)"

# Words of which identifiers and sample values are made.
DICTIONARY = (
    "access account address admin agent alpha application archive array author backup base batch beta block "
    "branch bucket buffer build button cache change chart check class client cloud code column common config "
    "content context control count create customer data date default delete demo detail device document domain "
    "dummy element email enable entry error event example export factory false feature field file filter final "
    "first folder format frame function gateway global group handler header height hello helper hidden home host "
    "image import index info input insert instance integer internal item label language last layer layout level "
    "library link list loader local login machine mail manager master member message method model module monitor "
    "name network node note null number object offset option order output package page parameter parent password "
    "path pattern placeholder platform player plugin point policy pool port position prefix preview price primary "
    "print private process product profile program project property protocol provider proxy public query queue quick "
    "random range read record redirect reference region register release remote remove render replace report "
    "repository request require reset resource response result return role root route rule sample schema scope script "
    "search second secret section secure security select sequence server service session setting shared simple site "
    "size sort source space staging standard start state static status storage store stream string style submit "
    "summary support switch system table target task team template temp test text theme thread time title token tool "
    "total trace track transaction transfer tree trigger true type undefined unique unit unknown update upload user "
    "util valid value variable vector vendor version video view virtual visible volume wait warning watch widget "
    "width window word work worker wrapper write year your zero zone").split()
CREDENTIAL = "key|token|secret|passw|pwd|auth|cred|bearer|private"
DIGEST = "sha|md5|hash|commit|digest|checksum|integrity|uuid|guid|rev|etag|build|image"
SAMPLE_PATH = "test|spec|example|sample|fixture|mock|doc|readme"
GENERATED_PATH = r"\.(lock|svg|csv|map|sum|min\.js|ipynb)$"


def find_tokens(docs: DataFrame, id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """(``id``, ``path``, ``key``, ``value``, ``after``) per long token, and per
    shorter one that is assigned to the name of a credential.

    ``key`` is the name that the token is given, or the nearest word before it,
    and ``after`` the word behind it.  Text without white space, such as compact
    JSON or a query string, can hold many tokens; there the words are the runs of
    token characters.  A null or empty text has no tokens.
    """
    def near(word: Column, at: Column) -> Column:
        before, earlier, after = (F.coalesce(F.get("words", at + k), F.lit("")) for k in (-1, -2, 1))
        return F.struct(word.alias("word"), before.alias("before"), earlier.alias("earlier"), after.alias("after"))

    def may_hold_tokens(w: Column) -> Column:
        return (F.length(w.word) >= MIN_LENGTH) | w.word.rlike("[:=].") | w.before.rlike("[:=]")

    words = docs.select(
        F.col(id).alias("id"), F.col(path).alias("path"),
        F.split(F.coalesce(F.col(text), F.lit("")), r"\s+").alias("words")).select(
        "id", "path", F.explode(F.filter(F.transform("words", near), may_hold_tokens)).alias("w")).select(
        "id", "path", "w.*")
    ending = F.reverse(F.concat_ws(" ", "earlier", "before"))
    runs = words.withColumns({
        "name": F.reverse(F.regexp_extract(ending, ASSIGNED, 1)),
        "runs": F.regexp_extract_all("word", F.lit(RUN), F.lit(1)),
        "gaps": F.regexp_extract_all("word", F.lit(RUN), F.lit(2))})

    def described(value: Column, at: Column) -> Column:
        outside = F.when(F.col("name") != "", F.col("name")).when(
            F.col("before").rlike(r"\w"), F.col("before")).otherwise(F.col("earlier"))
        inside = F.regexp_replace(F.get("runs", at - 1), "^[^A-Za-z0-9]+", "")
        return F.struct(
            F.when(at == 0, outside).otherwise(inside).alias("key"), value.alias("value"),
            F.coalesce(F.get("runs", at + 1), F.col("after")).alias("after"),
            F.when(at == 0, F.col("name") != "").otherwise(F.get("gaps", at - 1).rlike("[:=]")).alias("assigned"))

    def is_token(t: Column) -> Column:
        return (F.length(t.value) >= MIN_LENGTH) | (t.assigned & F.lower(t.key).rlike(CREDENTIAL))

    return runs.select("id", "path", F.explode(F.filter(F.transform("runs", described), is_token)).alias("t")).select(
        "id", "path", "t.key", "t.value", "t.after")


def _measures() -> dict[str, Column]:
    value, length = F.col("value"), F.greatest(F.length("value"), F.lit(1))
    kinds = value
    for characters, kind in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0"), ("[^a-zA-Z0-9]+", "-")):
        kinds = F.regexp_replace(kinds, characters, kind)

    def share(characters: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, characters, "")) / length

    def says(text: Column, words: str) -> Column:
        return F.lower(F.coalesce(text, F.lit(""))).rlike(words).cast("double")

    return {
        "length": length.cast("double"), "transitions": F.length(kinds) / length, "digits": share("[0-9]"),
        "upper": share("[A-Z]"), "hex": share("[0-9a-f]"), "vowels": share("[aeiouAEIOU]"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / length,
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")) / length,
        "credential_key": says(F.col("key"), CREDENTIAL), "digest_key": says(F.col("key"), DIGEST),
        "digest_after": says(F.col("after"), DIGEST),
        "sample_path": says(F.col("path"), SAMPLE_PATH), "generated_path": says(F.col("path"), GENERATED_PATH)}


def _vectors(tokens: DataFrame) -> DataFrame:
    measures = {f"_{name}": column for name, column in _measures().items()}
    return VectorAssembler(inputCols=list(measures), outputCol="_features").transform(
        tokens.withColumns(measures)).drop(*measures)


@dataclass
class SecretModel:
    forest: RandomForestClassificationModel | None
    prior: float  # the answer for every token where the findings had one label only


def train(findings: DataFrame, max_findings: int = MAX_FINDINGS, trees: int = 30) -> SecretModel:
    """Learn from ``findings``: (``path``, ``key``, ``value``, ``after``, ``label``),
    where label 1 is a real secret and 0 a false alarm.

    At most ``max_findings`` are used, chosen by a hash of their content.
    Findings without a value or label are left out.
    """
    columns = ["path", "key", "value", "after", "label"]
    chosen = settle(findings.select(*columns).where("value is not null and label is not null").orderBy(
        F.xxhash64(*columns), *columns).limit(max_findings), "secret-findings")
    n, secrets = chosen.agg(F.count("label"), F.sum("label")).first()
    if not n or secrets in (0, n):
        return SecretModel(None, ((secrets or 0) + 1) / (n + 2))
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", numTrees=trees, maxDepth=7, seed=1)
    return SecretModel(forest.fit(_vectors(chosen).withColumn("_label", F.col("label").cast("double"))), secrets / n)


def judge(tokens: DataFrame, model: SecretModel) -> DataFrame:
    """``tokens`` (as from ``find_tokens``) with the ``probability`` of a real secret,
    which replaces a column of that name."""
    tokens = tokens.drop("probability", "rawPrediction", "prediction")
    if model.forest is None:
        return tokens.withColumn("probability", F.lit(model.prior))
    scored = model.forest.transform(_vectors(tokens))
    return scored.withColumn("probability", vector_to_array("probability")[1]).drop(
        "_features", "rawPrediction", "prediction")
