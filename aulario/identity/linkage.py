"""Probabilistic record linkage of roster rows that belong to the same student.

The number of pairs that agree on a set of fields is derived from group sizes, giving the match model
exact statistics over all record pairs without a self-join. Records are then linked by grouping on
each set of fields whose agreement makes a match likely, and by fuzzy matching on names.
"""

from collections import defaultdict
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.functions.text import fold_spelling, is_email, or_empty
from aulario.identity.match_model import MatchModel, Pattern
from aulario.operators.columns import union_all
from aulario.operators.components import connected_components, star_edges
from aulario.operators.joins import lookup_join
from aulario.operators.similarity import find_similar_text_pairs
from aulario.operators.skew import fingerprint
from aulario.session import run_in_parallel
from aulario.storage import materialize

MATCH_THRESHOLD = 0.9

# Sentinel value that school offices enter for an unknown birth date.
PLACEHOLDER_DATE = "1900-01-01"

# An email with at least this many distinct birth dates is treated as a shared office address.
SHARED_EMAIL_BIRTH_DATE_THRESHOLD = 3

# A quoted or parenthesized nickname after a given name, which must not be treated as a middle name.
_NICKNAME = r'\s(?:"[^"]*+"|\([^()]*+\))'

MERGED_FIELDS = ("nombre", "apellido", "grado", "correo", "fecha_nacimiento", "sede")

# Name parts are compared separately, so that a typo in one part does not affect the others.
_NAME_PARTS = Pattern(["given_name", "first_surname", "other_surnames"])
_COMPARED_FIELDS = sorted(_NAME_PARTS | {"birth_date", "email", "school"})
_PATTERNS = [
    Pattern(fields)
    for size in range(len(_COMPARED_FIELDS) + 1)
    for fields in combinations(_COMPARED_FIELDS, size)
]

# Twins may differ only in given name, and unrelated students may share a full name. A match must therefore
# agree on the full given name and on at least two of: a surname, the birth date, the email.
_SUPPORTING_FIELD_GROUPS = (
    {"first_surname", "other_surnames"},
    {"birth_date"},
    {"email"},
)
_POSSIBLE_MATCHES = [
    pattern
    for pattern in _PATTERNS
    if "given_name" in pattern
    and sum(bool(pattern & fields) for fields in _SUPPORTING_FIELD_GROUPS) >= 2
]

_COUNTED_PATTERNS = [
    pattern for pattern in _PATTERNS if len(pattern) < 2 or pattern in _POSSIBLE_MATCHES
]

# Grouping key: a pattern's bitmask and the fingerprint of a record's values for that pattern's fields.
_PATTERN_KEY = ("pattern", "hash", "check")


def extract_comparison_fields(roster_rows: DataFrame) -> DataFrame:
    """Return each clean roster row's ``fila`` and comparison fields, with uninformative values set to null."""

    def normalize_name(name: Column) -> Column:
        return F.trim(F.regexp_replace(fold_spelling(name), r"[^\p{L}\p{N}]+", " "))

    def null_if_placeholder(text: Column, placeholder: str = "") -> Column:
        return F.nullif(text, F.lit(placeholder))

    surnames = F.split(normalize_name(F.col("apellido")), " ", 2)
    normalized = roster_rows.select(
        "fila",
        null_if_placeholder(
            normalize_name(F.regexp_replace("nombre", _NICKNAME, ""))
        ).alias("given_name"),
        null_if_placeholder(F.get(surnames, 0)).alias("first_surname"),
        F.get(surnames, 1).alias("other_surnames"),
        null_if_placeholder(F.col("fecha_nacimiento"), PLACEHOLDER_DATE).alias(
            "birth_date"
        ),
        F.when(is_email(F.col("correo")), F.lower("correo")).alias("email"),
        null_if_placeholder(F.col("sede")).alias("school"),
    )
    fields = materialize(normalized)
    shared_emails = (
        fields.groupBy("email")
        .agg(F.count_distinct("birth_date").alias("birth_dates"))
        .where(F.col("birth_dates") >= SHARED_EMAIL_BIRTH_DATE_THRESHOLD)
    )
    return (
        lookup_join(
            _complete_given_names(fields),
            shared_emails,
            ["email"],
            "left",
            split_by="fila",
        )
        .withColumn("email", F.when(F.col("birth_dates").isNull(), F.col("email")))
        .select("fila", *_COMPARED_FIELDS)
    )


def _complete_given_names(fields: DataFrame) -> DataFrame:
    """Expand a single given name, such as Juan, to the compound name with the same surname and birth date.

    An ambiguous name, as with the twins Juan Carlos and Juan David, is left unchanged and matches neither.
    """
    given_name = F.col("given_name")
    join_keys = ["first_name", "first_surname", "birth_date"]
    with_first_name = fields.withColumn(
        "first_name", F.substring_index(given_name, " ", 1)
    )
    compound_names = (
        with_first_name.where(given_name.contains(" "))
        .groupBy(*join_keys)
        .agg(
            F.when(F.min(given_name) == F.max(given_name), F.min(given_name)).alias(
                "compound"
            )
        )
    )
    expanded_name = F.coalesce(
        F.when(~given_name.contains(" "), F.col("compound")), given_name
    )
    return lookup_join(
        with_first_name, compound_names, join_keys, "left", split_by="fila"
    ).withColumn("given_name", expanded_name)


def _to_bitmask(pattern: Pattern) -> int:
    """Encode a set of comparison fields as a bitmask with one bit per field."""
    return sum(1 << _COMPARED_FIELDS.index(field) for field in pattern)


def _has_field(bitmask: Column | str, field: str) -> Column:
    return F.getbit(bitmask, F.lit(_COMPARED_FIELDS.index(field))) == 1


def _build_pattern_keys(
    records: DataFrame, patterns: list[Pattern], *passthrough_columns: str
) -> DataFrame:
    """Build one ``_PATTERN_KEY`` row per record and pattern, skipping patterns where the record has a null."""
    hashes = {
        field: F.when(F.col(field).isNotNull(), F.xxhash64(field))
        for field in _COMPARED_FIELDS
    }
    non_null_mask = sum(
        F.col(field).isNotNull().cast("int") * _to_bitmask(Pattern([field]))
        for field in _COMPARED_FIELDS
    )
    return (
        records.withColumns({**hashes, "known": non_null_mask})
        .withColumn("pattern", F.explode(F.lit(list(map(_to_bitmask, patterns)))))
        .withColumns(
            {
                field: F.when(_has_field("pattern", field), F.col(field)).otherwise(0)
                for field in _COMPARED_FIELDS
            }
        )
        .dropna(subset=_COMPARED_FIELDS)
        .select(
            *passthrough_columns, "known", "pattern", *fingerprint(*_COMPARED_FIELDS)
        )
        .toDF(*passthrough_columns, "known", *_PATTERN_KEY)
    )


def learn(fields: DataFrame) -> MatchModel:
    """Fit the match model to all pairs of distinct records from ``extract_comparison_fields``."""
    left, right = F.col("one"), F.col("other")
    pairs_per_record = right["count"] - (left["known"] == right["known"]).cast("int")
    ordered_pair_counts = (
        _build_pattern_keys(
            fields.select(*_COMPARED_FIELDS).distinct(), _COUNTED_PATTERNS
        )
        .groupBy(*_PATTERN_KEY, "known")
        .count()
        # The collected list is bounded even for hot keys, as there are only 64 sets of non-null fields.
        .groupBy(*_PATTERN_KEY)
        .agg(
            F.collect_list(F.struct("known", "count")).alias("kinds"),
            F.sum("count").alias("records"),
        )
        .where(F.col("records") > 1)
        .withColumn("one", F.explode("kinds"))
        .withColumn("other", F.explode("kinds"))
        .groupBy(left["known"].bitwiseAND(right["known"]), "pattern")
        .agg(
            F.sum(
                left["count"].cast("decimal(18,0)")
                * pairs_per_record.cast("decimal(18,0)")
            )
        )
    )
    patterns_by_mask = {_to_bitmask(pattern): pattern for pattern in _PATTERNS}
    agreement_counts = defaultdict(dict)
    for non_null_mask, agreement_mask, pair_count in sorted(
        ordered_pair_counts.collect()
    ):
        agreement_counts[patterns_by_mask[non_null_mask]][
            patterns_by_mask[agreement_mask]
        ] = (int(pair_count) // 2)
    return MatchModel.fit(_COMPARED_FIELDS, agreement_counts, _POSSIBLE_MATCHES)


def _match_probability(model: MatchModel, non_null_mask: Column) -> Column:
    """Return the match probability of a pair that has the ``non_null_mask`` fields and agrees only on ``pattern``."""
    weights = (
        F.when(_has_field("pattern", field), model.weight(field, agrees=True))
        .when(_has_field(non_null_mask, field), model.weight(field, agrees=False))
        .otherwise(0.0)
        for field in _COMPARED_FIELDS
    )
    return 1 / (1 + F.exp(-model.prior_weight - sum(weights)))


def _build_agreement_edges(fields: DataFrame, model: MatchModel) -> DataFrame:
    """Build edges with a match ``probability`` from the rows that agree on a pattern to one centre row.

    The centre has the least to disagree on, so if it matches on the pattern alone, all other rows match it.
    """
    pattern_keys = _build_pattern_keys(fields, _POSSIBLE_MATCHES, "fila")
    centres = (
        pattern_keys.groupBy(*_PATTERN_KEY)
        .agg(
            F.min(
                F.struct(-_match_probability(model, F.col("known")), "fila", "known")
            ).alias("centre"),
            F.count("*").alias("members"),
        )
        .where(F.col("members") > 1)
    )
    common_fields_mask = F.col("known").bitwiseAND(F.col("centre.known"))
    return (
        lookup_join(
            pattern_keys, centres, _PATTERN_KEY, split_by="fila", counted_in="members"
        )
        .select("fila", "centre.fila", _match_probability(model, common_fields_mask))
        .toDF("a", "b", "probability")
        .where(F.col("a") != F.col("b"))
    )


def _build_fuzzy_name_edges(fields: DataFrame) -> DataFrame:
    """Build edges between rows with the same birth date whose names differ only by a typo.

    Twins can have similar names too, so given names may differ only if the full names are one edit apart, and
    not in a word's final 'a' or 'o', which indicates a different name: Mario and María, Daniel and Daniela.
    """
    full_name = F.concat_ws(
        ",", "given_name", F.concat_ws(" ", "first_surname", "other_surnames")
    ).alias("name")
    distinct_names = materialize(
        fields.dropna(subset=["birth_date", "given_name", "first_surname"])
        .groupBy("birth_date", full_name)
        .agg(F.min("fila").alias("fila"))
    )
    given_name_a, given_name_b = (
        F.substring_index(column, ",", 1) for column in ("text_a", "text_b")
    )
    same_stem = F.regexp_replace(given_name_a, r"[ao]\b", "") == F.regexp_replace(
        given_name_b, r"[ao]\b", ""
    )
    return materialize(
        find_similar_text_pairs(distinct_names, ["birth_date"], "name")
        .where((given_name_a == given_name_b) | ((F.col("distance") == 1) & ~same_stem))
        .join(
            distinct_names.toDF("birth_date", "text_a", "a"), ["birth_date", "text_a"]
        )
        .join(
            distinct_names.toDF("birth_date", "text_b", "b"), ["birth_date", "text_b"]
        )
        .select("a", "b")
    )


def link_rows(roster_rows: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Assign each clean roster row a ``pupil`` cluster ID, shared by all rows of the same student.

    Clusters are the connected components formed by equal IDs and likely matches. ``match_probability``
    is the probability of the row's best match with another row, or null if none reaches ``threshold``.
    """
    rows = materialize(roster_rows.select("fila", "id_alumno", *MERGED_FIELDS))
    fields = materialize(extract_comparison_fields(rows))
    model, fuzzy_edges, same_id_edges = run_in_parallel(
        rows.sparkSession,
        partial(learn, fields),
        partial(_build_fuzzy_name_edges, fields),
        partial(
            star_edges, rows.where(F.col("id_alumno") != ""), ["id_alumno"], "fila"
        ),
    )
    # A fuzzy edge represents rows with any email and school, so assume the worst case where both differ.
    fuzzy_probability = model.probability(
        _NAME_PARTS | {"birth_date"}, known=Pattern(_COMPARED_FIELDS)
    )
    matches = materialize(
        union_all(
            [
                _build_agreement_edges(fields, model),
                fuzzy_edges.withColumn("probability", F.lit(fuzzy_probability)),
            ]
        )
        .where(F.col("probability") >= threshold)
        .groupBy("a", "b")
        .agg(F.max("probability").alias("probability"))
    )
    components = connected_components(
        union_all(edges.select("a", "b") for edges in (matches, same_id_edges))
    )
    max_probabilities = (
        matches.withColumn("end", F.explode(F.array("a", "b")))
        .groupBy("end")
        .agg(F.max("probability"))
    )
    return (
        rows.join(components.toDF("fila", "pupil"), "fila", "left")
        .join(max_probabilities.toDF("fila", "match_probability"), "fila", "left")
        .withColumn("pupil", F.coalesce("pupil", "fila"))
    )


def _position_if_present(column: str) -> Column:
    """Return the source row number, or null if ``column`` is null, empty or the placeholder date."""
    return F.when(~F.col(column).isin("", PLACEHOLDER_DATE), F.col("fila"))


def _first_id() -> Column:
    return or_empty(F.min_by("id_alumno", _position_if_present("id_alumno"))).alias(
        "pupil_id"
    )


def merge_pupils(linked_rows: DataFrame) -> DataFrame:
    """Merge ``link_rows`` output into one record per student, with their first ID and latest field values.

    ``match_probability`` is the minimum over the merged rows, so low-confidence merges can be reviewed first.
    """
    return (
        linked_rows.groupBy("pupil")
        .agg(
            F.min("fila").alias("first_fila"),
            _first_id(),
            *(
                F.max_by(column, _position_if_present(column)).alias(column)
                for column in MERGED_FIELDS
            ),
            F.count("*").alias("roster_rows"),
            F.count_distinct(F.nullif("id_alumno", F.lit(""))).alias("student_ids"),
            F.min("match_probability").alias("match_probability"),
        )
        .drop("pupil")
    )


def build_id_crosswalk(linked_rows: DataFrame) -> DataFrame:
    """Map each student ID in the ``link_rows`` output to the first ID in its cluster."""
    first_ids = linked_rows.groupBy("pupil").agg(_first_id())
    student_ids = (
        linked_rows.where(F.col("id_alumno") != "")
        .select("id_alumno", "pupil")
        .distinct()
    )
    return lookup_join(student_ids, first_ids, ["pupil"], split_by="id_alumno").drop(
        "pupil"
    )
