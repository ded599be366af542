"""Test record linkage on a synthetic roster with ground-truth pupil labels."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest

from aulario.identity import linkage, queries
from aulario.storage import materialize
from tests.support import (
    collect_dicts,
    create_df,
    run_sql,
    collect_sql_rows,
    collect_tuples,
)

ROSTER_SCHEMA = "fila bigint, id_alumno string, " + ", ".join(
    f"{name} string" for name in linkage.MERGED_FIELDS
)


def generate_labelled_roster() -> list[tuple[int, dict]]:
    """Generate (true pupil ID, record) pairs with re-registrations and hard negatives such as twins and siblings."""
    rng = random.Random(11)

    def generate_name(syllables: int) -> str:
        return "".join(
            rng.choice("bdlmrt") + rng.choice("aeío") for _ in range(syllables)
        ).title()

    def generate_birth_date() -> str:
        return str(date(2008, 1, 1) + timedelta(days=rng.randrange(3000)))

    rows = []
    for pupil_id in range(1200):
        school = f"SD{rng.randrange(8)}"
        record = {
            "nombre": generate_name(2),
            "apellido": f"{generate_name(2)} {generate_name(2)}",
            "grado": "5",
            "correo": rng.choice(
                [f"p{pupil_id}@aula.example"] * 6 + ["", f"oficina@{school}.example"]
            ),
            "fecha_nacimiento": generate_birth_date(),
            "sede": school,
        }
        if pupil_id % 10 == 9:
            shared_fields = ["apellido", "sede", "fecha_nacimiento"][
                : rng.choice([2, 2, 3])
            ]
            record.update({name: rows[-1][1][name] for name in shared_fields})
        rows.append((pupil_id, record))
        for duplicate_index in range(rng.choice([0] * 8 + [1, 3])):
            changes = {
                "nombre": record["nombre"] + "h",
                "apellido": record["apellido"][:-1] + "z",
                "correo": f"p{pupil_id}.{duplicate_index}@aula.example",
                "fecha_nacimiento": rng.choice([None, generate_birth_date()]),
                "sede": "SD9",
            }
            record = {**record, **dict([rng.choice(list(changes.items()))])}
            rows.append(
                (
                    pupil_id,
                    {**record, "nombre": record["nombre"].upper().replace("Í", "I")},
                )
            )
    return rows


@pytest.fixture(scope="module")
def planted(spark):
    roster = generate_labelled_roster()
    rows = [
        (row_id, f"E{row_id}", *record.values())
        for row_id, (_, record) in enumerate(roster)
    ]
    return [pupil_id for pupil_id, _ in roster], create_df(spark, ROSTER_SCHEMA, rows)


def count_pairs_within_groups(labels) -> int:
    return sum(size * (size - 1) // 2 for size in Counter(labels).values())


def test_linkage_meets_pairwise_precision_and_recall_thresholds(planted):
    true_labels, roster_df = planted
    predicted_labels = [
        pupil_id
        for _, pupil_id in sorted(
            collect_tuples(linkage.link_rows(roster_df).select("fila", "pupil"))
        )
    ]
    true_positives = count_pairs_within_groups(zip(true_labels, predicted_labels))
    assert true_positives / count_pairs_within_groups(predicted_labels) >= 0.99
    assert true_positives / count_pairs_within_groups(true_labels) >= 0.85


def test_twins_are_not_linked_despite_shared_email_or_similar_names(spark, planted):
    twins = [
        ("Lucas", "Uriz Ybar"),
        ("Valentina", "Uriz Ybar"),
        ("Mario", "Zubi"),
        ("María", "Zubi"),
    ]
    twins += [(name, "Pérez Gómez") for name in ("Juan Carlos", "Juan David", "Juan")]
    twins += [
        ("José Mario", "Vax"),
        ("José María", "Vax"),
        ("Ana Lucía", "Wex"),
        ("Ana (Nita)", "Wex"),
    ]
    rows = [
        (
            -number,
            f"T{number}",
            name,
            surnames,
            "5",
            f"{surnames[0]}@casa.example",
            "2012-03-04",
            "SD1",
        )
        for number, (name, surnames) in enumerate(twins, 1)
    ]
    linked_df = linkage.link_rows(
        planted[1].union(create_df(spark, ROSTER_SCHEMA, rows))
    )
    pupil_by_name = dict(
        collect_tuples(linked_df.where("fila < 0").select("nombre", "pupil"))
    )
    assert pupil_by_name.pop("Ana (Nita)") == pupil_by_name["Ana Lucía"] and len(
        set(pupil_by_name.values())
    ) == len(pupil_by_name)


def test_chance_agreement_matches_brute_force_over_all_pairs(planted):
    fields_df = materialize(
        linkage.extract_comparison_fields(planted[1].where("fila < 300"))
    )
    records = collect_dicts(fields_df.drop("fila").distinct())
    pairs = list(combinations(records, 2))
    model = linkage.learn(fields_df)
    for name, rate in model.by_chance.items():
        agreements = [a[name] == b[name] for a, b in pairs if a[name] and b[name]]
        assert rate == pytest.approx((sum(agreements) + 0.5) / (len(agreements) + 1))
        assert model.among_matches[name] > 4 * rate


def test_missing_email_scores_between_mismatch_and_exact_match(spark, planted):
    emails = {
        "Xul": ("x@a.example", "x@a.example"),
        "Yul": ("y@a.example", ""),
        "Zul": ("z@a.example", "z@b.example"),
    }
    pupils = [
        (surname, email)
        for surname, email_pair in emails.items()
        for email in email_pair
    ]
    rows = [
        (
            -number,
            f"T{number}",
            "Quim",
            surname,
            "5",
            email,
            f"201{ord(surname[0]) % 4}-03-04",
            "SD1",
        )
        for number, (surname, email) in enumerate(pupils, 1)
    ]
    linked_df = linkage.link_rows(
        planted[1].union(create_df(spark, ROSTER_SCHEMA, rows))
    )
    probabilities = dict(
        collect_tuples(
            linked_df.where("fila < 0").select("apellido", "match_probability")
        )
    )
    assert probabilities["Xul"] > probabilities["Yul"] > probabilities["Zul"]


def test_merged_record_keeps_first_id_and_latest_values(spark):
    rows = [
        (1, "", "Ana", "Paz", "4", "", "2012-03-04", "Sur", 9, 0.95),
        (2, "S7", "Ana", "Paz", "4", "a@aula.example", "2012-03-04", "Sur", 9, 0.99),
        (3, "S1", "Anna", "Paz", "5", "", "1900-01-01", "Norte", 9, None),
    ]
    linked_df = create_df(
        spark, f"{ROSTER_SCHEMA}, pupil bigint, match_probability double", rows
    )
    assert collect_tuples(linkage.merge_pupils(linked_df)) == [
        (
            1,
            "S7",
            "Anna",
            "Paz",
            "5",
            "a@aula.example",
            "2012-03-04",
            "Norte",
            3,
            2,
            0.95,
        )
    ]
    assert sorted(collect_tuples(linkage.build_id_crosswalk(linked_df))) == [
        ("S1", "S7"),
        ("S7", "S7"),
    ]


def test_every_row_and_id_belongs_to_exactly_one_pupil(spark, any_dir):
    roster = collect_sql_rows(any_dir, "roster_rows")
    pupils = collect_dicts(queries.student_record_linkage(spark, any_dir))
    crosswalk = collect_tuples(queries.student_id_crosswalk(spark, any_dir))
    assert sum(pupil["roster_rows"] for pupil in pupils) == len(roster)
    assert sorted(student_id for student_id, _ in crosswalk) == sorted(
        {row["id_alumno"] for row in roster} - {""}
    )
    assert Counter(pupil_id for _, pupil_id in crosswalk) == {
        pupil["pupil_id"]: pupil["student_ids"]
        for pupil in pupils
        if pupil["student_ids"]
    }


def test_linkage_agrees_with_held_out_clerical_reviews(spark, data_dir):
    crosswalk = dict(collect_tuples(queries.student_id_crosswalk(spark, data_dir)))
    reviews = collect_tuples(
        run_sql(data_dir, "SELECT id_a, id_b, misma_persona FROM revisiones")
    )
    confusion_matrix = Counter(
        (crosswalk[a] == crosswalk[b], is_match)
        for a, b, is_match in reviews
        if a in crosswalk and b in crosswalk
    )
    assert confusion_matrix[True, True] >= 0.9 * (
        confusion_matrix[True, True] + confusion_matrix[True, False]
    )
    assert confusion_matrix[True, True] >= 0.85 * (
        confusion_matrix[True, True] + confusion_matrix[False, True]
    )
