"""Check saved networks and factorization machines against row-by-row reference implementations on edge-case data."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from factorloom.jobs import agents, banknotes, income
from factorloom.jobs.banknotes_sql import BANKNOTES
from factorloom.jobs.census import NUMERIC_FIRST_FIELDS
from tests.compare import collect_by_key, close, query_records, sigmoid


def relu(x):
    return np.maximum(x, 0)


def softmax(x):
    return np.exp(x) / np.exp(x).sum()


class ReferenceModel:
    def __init__(self, data_dir: str, model_name: str):
        self.named = defaultdict(dict)
        rows_by_tensor = defaultdict(list)
        for row in query_records(
            data_dir,
            f"FROM saved_weights WHERE model_name = '{model_name}' ORDER BY row_no",
        ):
            self.named[row["tensor"]][row["row_name"]] = np.array(row["vals"])
            rows_by_tensor[row["tensor"]].append(row["vals"])
        self.tensor = {name: np.array(rows) for name, rows in rows_by_tensor.items()}

    def layers(self, x, layer_names: str, activation=relu):
        for i, name in enumerate(layer_names.split()):
            x = (activation(x) if i else x) @ self.tensor[name] + self.tensor[
                f"{name}_b"
            ][0]
        return x


@pytest.fixture(scope="module")
def people(odd_dir) -> dict[int, list[tuple]]:
    """Map each person ID to a list of (field, feature name, feature value) tuples."""
    rows = query_records(odd_dir, "FROM census")

    def encode(field, value):
        if value is None:
            return field, None, 0
        if field not in NUMERIC_FIRST_FIELDS.numeric:
            return field, f"{field}-{value}", 1
        column = [row[field] for row in rows if row[field] is not None]
        return field, field, (value - min(column)) / (max(column) - min(column) or 1)

    return {
        row["person_id"]: [
            encode(field, row[field]) for field in NUMERIC_FIRST_FIELDS.names
        ]
        for row in rows
    }


@pytest.fixture(scope="module")
def images(odd_dir) -> list[dict]:
    rows = query_records(odd_dir, "FROM digits WHERE len(pixels) = 784")
    return [
        row | {"pixels": np.array(row["pixels"])}
        for row in rows
        if all(p in range(256) for p in row["pixels"])
    ]


def test_deepfm_scores_match_reference(spark, odd_dir, people):
    ref = ReferenceModel(odd_dir, "deepfm")
    scores = collect_by_key(income.deepfm_score(spark, odd_dir), "person_id")
    assert scores.keys() == people.keys()
    for person_id, features in people.items():
        active = [
            (name, x, x * ref.named["v"][field])
            for field, name, x in features
            if name in ref.named["w"]
        ]
        linear = sum(ref.named["w"][name][0] * x for name, x, _ in active)
        e = np.array([e for *_, e in active])
        l1_output = ref.tensor["l1_b"][0] + sum(
            e @ ref.named["l1"][name].reshape(15, 64) for name, _, e in active
        )
        l4_input = np.r_[
            linear,
            (e.sum() ** 2 - (e**2).sum()) / 2,
            relu(ref.layers(relu(l1_output), "l2 l3")),
        ]
        assert close(
            scores[person_id]["probability"], sigmoid(ref.layers(l4_input, "l4"))[0]
        )


def test_deepfm_scores_text_line_and_table_row_equally(spark, tiny_dir, tmp_path):
    [person] = query_records(tiny_dir, "FROM census ORDER BY person_id LIMIT 1")
    csv_values = [
        "" if value is None else str(value) for value in list(person.values())[1:]
    ]
    (tmp_path / "people.data").write_text(",".join(csv_values) + "\ncut, short\n")
    [scored_row] = income.deepfm_score_new_rows(
        spark, tiny_dir, text_dir=str(tmp_path)
    ).collect()
    assert close(
        scored_row.probability,
        dict(income.deepfm_score(spark, tiny_dir).collect())[person["person_id"]],
    )


def test_afm_scores_and_attention_match_reference(spark, odd_dir, people):
    ref = ReferenceModel(odd_dir, "afm")
    scores = collect_by_key(income.afm_score(spark, odd_dir), "person_id")
    attentions = []
    top_pairs = collect_by_key(
        income.afm_strongest_pairs(spark, odd_dir, k=1), "person_id"
    )
    pairs = list(combinations(NUMERIC_FIRST_FIELDS.names, 2))
    for person_id, features in people.items():
        e = [x * ref.named["v"].get(name, np.zeros(10)) for _, name, x in features]
        products = np.array([a * b for a, b in combinations(e, 2)])
        attentions.append(
            softmax(relu(ref.layers(products, "att")) @ ref.tensor["h"][0])
        )
        linear = ref.tensor["w0"].item() + sum(
            ref.named["w"].get(name, [0])[0] * x for _, name, x in features
        )
        assert close(
            scores[person_id]["probability"],
            sigmoid(linear + attentions[-1] @ products @ ref.tensor["p"][0]),
        )
        assert close(
            scores[person_id]["unit_probability"],
            sigmoid(linear + products.sum(axis=0) @ ref.tensor["p"][0]),
        )
        contributions = attentions[-1] * (products @ ref.tensor["p"][0])
        row = top_pairs[person_id]
        top_idx = np.abs(contributions).argmax()
        assert (row["field_a"], row["field_b"]) == pairs[top_idx] and close(
            row["contribution"], contributions[top_idx]
        )
    summary = collect_by_key(income.afm_attention(spark, odd_dir), "field_a", "field_b")
    for pair, weights in zip(pairs, np.transpose(attentions), strict=True):
        assert close(
            list(summary[pair].values())[2:],
            [weights.mean(), weights.min(), weights.max()],
        )


def test_full_batch_descent_matches_numerical_gradient(spark, odd_dir):
    records = query_records(odd_dir, BANKNOTES)
    ref = ReferenceModel(odd_dir, "fm")
    raw = np.array([record["measures"] for record in records])
    labels = np.array([record["label"] for record in records])
    x = (raw - raw.min(axis=0)) / np.where(np.ptp(raw, axis=0), np.ptp(raw, axis=0), 1)

    def loss(params):
        v = params[5:].reshape(4, 3)
        interactions = sum(
            v[i] @ v[j] * x[:, i] * x[:, j] for i, j in combinations(range(4), 2)
        )
        p = sigmoid(params[0] + x @ params[1:5] + interactions)
        return -np.log(np.where(labels, p, 1 - p)).mean()

    params = np.concatenate([ref.tensor[name].ravel() for name in ("w0", "w", "v")])
    history = sorted(banknotes.banknote_fm_descent(spark, odd_dir).collect())
    assert [row.step_no for row in history] == list(range(21))
    for row in history:
        assert close([row.w0, *row.w, *row.v], params) and close(row.loss, loss(params))
        params = params - 0.01 * np.array(
            [loss(params + 1e-20j * unit).imag / 1e-20 for unit in np.eye(len(params))]
        )


def _is_valid_observation(observation) -> bool:
    return (
        observation is not None
        and len(observation) == 4
        and np.isfinite(np.array(observation, float)).all()
    )


def test_q_values_td_targets_and_actions_match_reference(spark, odd_dir):
    online_net = ReferenceModel(odd_dir, "qnet")
    target_net = ReferenceModel(odd_dir, "qtarget")
    logged_steps = query_records(
        odd_dir, "SELECT DISTINCT * FROM agent_steps WHERE game = 'pole'"
    )
    valid_steps = [step for step in logged_steps if _is_valid_observation(step["obs"])]
    actions = collect_by_key(agents.q_network_actions(spark, odd_dir), "step_id")
    assert len(actions) == len(valid_steps)
    expected, losses = {}, defaultdict(float)
    for step in valid_steps:
        q_values = online_net.layers(np.array(step["obs"]), "l1 l2 l3", np.tanh)
        row = actions[step["step_id"]]
        assert (
            close(row["q_values"], q_values)
            and row["greedy_action"] == q_values.argmax()
        )
        assert close(row["epsilon"], 0.99 * 0.9999 ** (step["episode_no"] + 1))
        assert row["explored"] or row["chosen_action"] == row["greedy_action"]
        if (
            _is_valid_observation(step["next_obs"])
            and step["action_no"] in (0, 1)
            and np.isfinite(np.float64(step["reward"]))
        ):
            max_next_q = target_net.layers(
                np.array(step["next_obs"]), "l1 l2 l3", np.tanh
            ).max()
            td_target = -200 if step["done"] else step["reward"] + 0.99 * max_next_q
            episode = (step["run_id"], step["episode_no"])
            expected[step["step_id"]] = td_target, q_values[step["action_no"]], episode
            losses[episode] += (td_target - q_values[step["action_no"]]) ** 2
    assert 0.93 < np.mean([row["explored"] for row in actions.values()]) < 1
    assert 0.4 < np.mean([row["chosen_action"] for row in actions.values()]) < 0.6
    actual = sorted(agents.td_targets_and_loss(spark, odd_dir).collect())
    assert close(
        actual,
        [
            [key, *values, losses[episode]]
            for key, (*values, episode) in sorted(expected.items())
        ],
    )
