"""Secret scans with corpus-wide ownership: what many owners copied is an example, what one owner holds looks live.

Spans are found with regular expressions in whole texts.  A hash of each candidate is then counted over the corpus by
distinct owners and repositories.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drytrace.session import cut_lineage


@dataclass(frozen=True)
class SecretKind:
    """A kind of secret: the group of the pattern that holds the secret itself, and the least lengths of match and secret."""

    name: str
    pattern: str
    group: int = 0
    least_match: int = 1
    least_secret: int = 1


BASE_KINDS = (
    SecretKind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, least_secret=12),
    SecretKind("access", r"AKIA[A-Z0-9]+", least_match=18),
    SecretKind("hex", r"[0-9a-f]{16,}"),
)
#: From the BEGIN line of a private key through its END line; without one, through the header fields and base64 lines that
#: follow.  Line breaks may also be written as ``\\n``.  Possessive repeats keep long texts from using up the stack.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*+(?:-{1,4}+(?!-)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
               r"|(?:(?:\s|\\[rn])++[A-Za-z-]++:\x20[^\r\n\\]*+)*+(?:(?:\s|\\[rn])++[A-Za-z0-9+/]{16,}+=*+)*+(?:(?:\s|\\[rn])++[A-Za-z0-9+/]++={1,2}+)?+)")
#: Kinds found beside the base ones: prefixes that code hosts and chat services give their tokens, and private keys.
MORE_KINDS = (
    SecretKind("forge", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretKind("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretKind("key", PRIVATE_KEY),
)
REPLACEMENT = "[secret]"


def _spans(text: Column, kind: SecretKind, order: int) -> Column:
    """All matches of a kind as structs (start, order, kind, end, secret), in code points.

    The parts of the text between the matches tell where each match starts.
    """
    pattern = F.lit(kind.pattern)
    matches, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, kind.pattern, -1)
    secrets = F.regexp_extract_all(text, pattern, F.lit(kind.group)) if kind.group else matches
    lengths = F.transform(F.arrays_zip(gaps.alias("gap"), matches.alias("match")),
                          lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.coalesce(F.length(x["match"]), F.lit(0)).alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    starts = F.aggregate(lengths, start, lambda done, x: F.struct(
        (done["at"] + x["gap"] + x["match"]).alias("at"), F.array_append(done["starts"], done["at"] + x["gap"]).alias("starts")))["starts"]
    # Zipped, since an expression within the function would be computed again for every match.
    found = F.transform(F.arrays_zip(starts.alias("start"), matches.alias("match"), secrets.alias("secret")), lambda x: F.struct(
        x["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind.name).alias("kind"),
        (x["start"] + F.length(x["match"])).alias("end"), x["secret"].alias("secret")))
    found = F.filter(found, lambda x: (x["end"] - x["start"] >= kind.least_match) & (F.length(x["secret"]) >= kind.least_secret))
    return F.when(text.rlike(kind.pattern), found).otherwise(F.array().cast(
        "array<struct<start:int,order:int,kind:string,end:int,secret:string>>"))


def find_secrets(text: Column) -> Column:
    """All candidate secrets of a text, by start and then kind; null texts have none."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(_spans(text, kind, order) for order, kind in enumerate((*BASE_KINDS, *MORE_KINDS)))))


def joined_spans(found: Column) -> Column:
    """Spans written as kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def ownership(candidates: DataFrame) -> DataFrame:
    """For each hash of a candidate (columns hash, owner, repository): in how many owners and repositories it occurs.

    Copies collapse before each shuffle, so a secret in a third of all rows costs a few rows per task.
    """
    repositories = candidates.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
    owners = repositories.groupBy("hash", "owner").agg(F.count("one").alias("repositories"))
    return owners.groupBy("hash").agg(F.count("*").alias("n_owners"), F.sum("repositories").alias("n_repositories"))


def _scanned(documents: DataFrame, text_column: str, owner_column: str, repository_column: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``documents`` without texts but with their secrets, and each row's live and copied secrets."""
    found = cut_lineage(documents.select(F.col(repository_column).cast("string").alias("repository"), F.col(owner_column).alias("owner"),
                                         F.monotonically_increasing_id().alias("row"), find_secrets(F.col(text_column)).alias("found")))
    single = (found.where(F.size("found") > 0)
              .select("row", F.coalesce("owner", F.lit("")).alias("owner"), F.coalesce("repository", F.lit("")).alias("repository"),
                      F.explode(F.array_distinct("found.secret")).alias("secret"))
              .withColumn("hash", F.sha2("secret", 256)))
    return found, single


def scan_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", owner_column: str = "source",
                 copied_owners: int = 3) -> DataFrame:
    """Find secrets in every whole text: one row per input row.

    Columns: the id; ``n_assign``, ``n_access`` and ``n_hex`` (base spans by kind); ``base_sha256`` (hash of the base spans as
    kind:start:end); ``spans`` (all spans); ``n_live`` and ``n_copied`` (distinct secrets held by fewer than ``copied_owners``
    owners, or by that many).  A null owner counts as an owner of its own.
    """
    found, single = _scanned(documents, text_column, owner_column, id_column)
    owners = ownership(single.select("hash", "owner", "repository"))
    per_row = (single.select("row", "hash").join(owners, "hash").groupBy("row")
               .agg(F.count_if(F.col("n_owners") < copied_owners).alias("n_live"), F.count_if(F.col("n_owners") >= copied_owners).alias("n_copied")))
    base = F.filter("found", lambda x: x["order"] < len(BASE_KINDS))

    def of_kind(kind: SecretKind) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind.name)).cast("long").alias(f"n_{kind.name}")

    return (found.join(per_row, "row", "left")
            .select(F.col("repository").cast("long").alias(id_column), *map(of_kind, BASE_KINDS),
                    F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("found")).alias("spans"),
                    F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied")))


def redact_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", owner_column: str = "source",
                   copied_owners: int = 3) -> DataFrame:
    """The same rows and columns, with live-looking secrets in the texts replaced; widely copied examples stay."""
    _, single = _scanned(documents, text_column, owner_column, id_column)
    copied = ownership(single.select("hash", "owner", "repository")).where(F.col("n_owners") >= copied_owners)
    live = (single.join(copied, "hash", "left_anti")
            .groupBy(F.col("repository").alias("_repository")).agg(F.sort_array(F.collect_set(F.struct(F.length("secret"), "secret")), False)["secret"].alias("_live")))
    # Longest first, since a secret can hold another one.
    clean = F.aggregate("_live", F.col(text_column), lambda text, secret: F.replace(text, secret, F.lit(REPLACEMENT)))
    return (documents.join(live, F.coalesce(F.col(id_column).cast("string"), F.lit("")) == F.col("_repository"), "left")
            .withColumn(text_column, F.when(F.col("_live").isNotNull(), clean).otherwise(F.col(text_column)))
            .select(*(F.col(f"`{c}`") for c in documents.columns)))
