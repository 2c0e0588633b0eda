"""Tests for training on triples, fine-tuning a saved model, and folding in new users and items."""

from collections import defaultdict

import numpy as np
import pytest

from slatecraft.datasets.lists import labelled_lists
from slatecraft.models.fold_in import fold_in
from slatecraft.models.model import load_model
from slatecraft.queries import preparation_sql
from slatecraft.sources.tables import read_raw_logs
from tests import brute_force, made_up
from tests.comparing import run_sql


def read_stored_vectors(model_dir):
    return {
        entity: brute_force.read_vectors(model_dir, f"{entity}_factors")
        for entity in ("user", "item")
    }


@pytest.fixture(scope="module")
def with_newcomers(tmp_path_factory):
    tables = made_up.generate_edge_case_tables()
    for name in ("user_factors", "item_factors"):
        del tables[name][2::3]
    return made_up.write_tables(tmp_path_factory.mktemp("newcomers"), tables)


def assert_vectors_minimize_loss(new_entities, data_dir):
    vectors = read_stored_vectors(data_dir)
    examples = defaultdict(list)
    for row in run_sql(preparation_sql.LABELLED_ROWS, data_dir).to_pylist():
        for entity, other in (("user", "item"), ("item", "user")):
            is_example = (
                row[entity] not in vectors[entity] and row[other] in vectors[other]
            )
            if is_example and row["item"] not in (None, -1):
                examples[entity, row[entity]].append(
                    (vectors[other][row[other]], row["target"])
                )
    assert sorted(row[:2] for row in new_entities) == sorted(examples)
    assert {row.entity for row in new_entities} == {"user", "item"}
    for row in new_entities:
        fixed_vectors, targets = map(np.array, zip(*examples[row[:2]]))
        vec = np.array(row.vec)
        logits = fixed_vectors @ vec
        loss = np.sum(np.logaddexp(0, logits) - logits * targets) + vec @ vec / 2
        assert (row.n_examples, row.cost) == (
            len(targets),
            pytest.approx(loss, rel=1e-9),
        )
        assert (
            np.linalg.norm((1 / (1 + np.exp(-logits)) - targets) @ fixed_vectors + vec)
            < 1e-4
        )


def test_partitioned_fold_in_minimizes_loss_and_extends_model(spark, with_newcomers):
    base_model = load_model(spark, with_newcomers, "mf")
    examples_df = labelled_lists(read_raw_logs(spark, with_newcomers))
    model, new_entities_df = fold_in(base_model, examples_df, pairs_per_part=4)
    rows = new_entities_df.collect()
    assert_vectors_minimize_loss(rows, with_newcomers)
    new_users = {row.id: row.vec for row in rows if row.entity == "user"}
    assert dict(model.users.collect()) == dict(base_model.users.collect()) | new_users
