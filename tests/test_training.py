"""Training and selection against a direct NumPy statement of the method,
on small made-up example tables (width 6)."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pawline.operators import linear_kernels, svm
from pawline.operators.selection import Grid
from pawline.plans.nested import NestedSuites
from pawline.plans.suite import ClassifierSuite

W = 6


def brute_force(x, s, num_iter, step=1.0, reg=0.01, tol=1e-3):
    """The method as stated: full-batch hinge subgradient, L2, no intercept."""
    w = np.zeros(x.shape[1])
    n = len(x)
    stop = None
    for t in range(1, num_iter + 1):
        viol = s * (x @ w) < 1
        g = -(s[viol][:, None] * x[viol]).sum(axis=0) / n
        eta = step / math.sqrt(t)
        new = (1 - eta * reg) * w - eta * g
        done = t >= 2 and np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1)
        w = new
        if done:
            stop = t
            break
    return w, stop


def make_rows(rng, n_per_class, labels, noise=1.0):
    rows = []
    for k, lab in enumerate(labels):
        for i in range(n_per_class[k]):
            v = np.maximum(0, rng.normal(0, noise, W))
            v[k % W] += 2.0
            split = "train" if i % 5 else "test"
            rows.append((f"{lab}_{i}", lab, split, [float(a) for a in v]))
    return rows


@pytest.fixture(scope="module")
def fitted(spark):
    rng = np.random.default_rng(7)
    labels = ["Zeta", "alpha", "beta"]
    rows = make_rows(rng, [9, 12, 7], labels)
    df = spark.createDataFrame(rows, "id string, label string, split string, features array<double>")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(svm, "RUN_BYTES", 5 * 8 * W)  # five runs in a set: several sets
        patch.setattr(svm, "SCORING_BYTES", 7 * 8 * W)  # and seven models in a broadcast
        yield ClassifierSuite(spark, df, Grid((3, 10, 40), (1.0, 0.5), (0.01,)), width=W).fit(), rows


def _task_data(rows, task, kind, a, b, label_1):
    x, s = [], []
    for rid, lab, split, f in rows:
        if split != "train":
            continue
        if kind == "ovo" and lab not in (a, b):
            continue
        tl = lab if kind == "ovo" or lab == a else "All"
        x.append(f)
        s.append(1.0 if tl == label_1 else -1.0)
    return np.array(x), np.array(s)


def test_weights_match_the_method(spark, fitted):
    suite, rows = fitted
    models = {(r["task"], r["model_number"]): r for r in suite.models().collect()}
    assert models
    for t in suite.tasks:
        x, s = _task_data(rows, t.task, t.kind, t.class_a, t.class_b, t.label_1)
        for mn, ni, step, reg in suite.points:
            w, stop = brute_force(x, s, ni, step, reg)
            got = models[(t.task, mn)]
            assert np.allclose(got["weights"], w, rtol=1e-9, atol=1e-12)
            assert got["iterations_run"] == (stop if stop else ni)


def test_smaller_counts_are_prefixes(spark, fitted):
    suite, rows = fitted
    t = suite.tasks[0]
    x, s = _task_data(rows, t.task, t.kind, t.class_a, t.class_b, t.label_1)
    long_w, long_stop = brute_force(x, s, 40)
    short_w, _ = brute_force(x, s, 3)
    if long_stop is None or long_stop > 3:
        assert not np.allclose(long_w, short_w)


def test_swapping_labels_negates_weights():
    rng = np.random.default_rng(3)
    x = np.maximum(0, rng.normal(size=(20, W)))
    s = np.where(rng.random(20) < 0.5, 1.0, -1.0)
    w1, _ = brute_force(x, s, 30)
    w2, _ = brute_force(x, -s, 30)
    assert np.allclose(w1, -w2)


def test_metrics_and_selection(spark, fitted):
    suite, rows = fitted
    metrics = {(r["task"], r["model_number"]): r for r in suite.metrics().collect()}
    models = {(r["task"], r["model_number"]): r for r in suite.models().collect()}
    for t in suite.tasks:
        test = [(lab, f) for _, lab, split, f in rows if split == "test"
                and (t.kind == "ova" or lab in (t.class_a, t.class_b))]
        best_mn, best_acc = None, -1
        for mn, *_ in suite.points:
            w = np.array(models[(t.task, mn)]["weights"])
            correct = 0
            for lab, f in test:
                tl = lab if t.kind == "ovo" or lab == t.class_a else "All"
                pred = t.label_1 if float(np.dot(w, f)) > 0 else t.label_0
                correct += pred == tl
            m = metrics[(t.task, mn)]
            assert m["n_test"] == len(test) and m["n_correct"] == correct
            assert m["errors"] == len(test) - correct
            if correct / len(test) > best_acc:
                best_mn, best_acc = mn, correct / len(test)
        best = suite.best().where(f"task = '{t.task}'").collect()[0]
        assert best["model_number"] == best_mn


def _chosen(suite):
    """Each task with the weights of its best model."""
    weights = {r.task: np.array(r.weights) for r in suite.best_models().collect()}
    return [(t, weights[t.task]) for t in suite.tasks]


def _side(t, label):
    return label if t.kind == "ovo" or label == t.class_a else "All"


def test_predictions_of_every_model_and_of_the_best(spark, fitted):
    suite, rows = fitted
    test = [(i, label, np.array(f)) for i, label, split, f in rows if split == "test"]
    tasks = {t.task: t for t in suite.tasks}
    got = {(r.task, r.model_number, r.id): r for r in suite.predictions().collect()}
    for m in suite.models().collect():
        t = tasks[m.task]
        for i, label, x in test:
            r = got.pop((m.task, m.model_number, i), None)
            if t.kind == "ovo" and label not in (t.class_a, t.class_b):
                assert r is None
                continue
            assert r.margin == pytest.approx(np.dot(m.weights, x)) and r.label_index_predicted == (r.margin > 0)
            assert r.label_index == (_side(t, label) == t.label_1)
    assert not got
    best = {(r.task, r.id): r for r in suite.best_predictions().collect()}
    for t, w in _chosen(suite):
        for i, label, x in test:
            if t.kind == "ova" or label in (t.class_a, t.class_b):
                r, named = best.pop((t.task, i)), t.label_1 if w @ x > 0 else t.label_0
                assert (r.true_label, r.predicted_label, r.correct) == (_side(t, label), named, named == _side(t, label))
    assert not best


def test_accuracy_and_violations_on_the_training_rows(spark, fitted):
    suite, rows = fitted
    got = {r.task: r for r in suite.train_accuracy().collect()}
    runs = {r.task: r for r in suite.convergence(0.5, 0.01).collect()}
    for t, w in _chosen(suite):
        x, s = _task_data(rows, t.task, t.kind, t.class_a, t.class_b, t.label_1)
        assert (got[t.task].n_train, got[t.task].n_correct) == (len(x), ((x @ w > 0) == (s > 0)).sum())
        last, stop = brute_force(x, s, 40, 0.5)
        assert runs[t.task].stop_iteration == stop and runs[t.task].weight_norm == pytest.approx(np.linalg.norm(last))
        assert runs[t.task].n_margin_violations == (s * (x @ last) < 1).sum()


def test_one_class_for_each_row_by_votes_and_by_margin(spark, fitted):
    suite, rows = fitted
    df = spark.createDataFrame([(i, label, f) for i, label, _, f in rows], "id string, label string, features array<double>")
    votes = {r.id: r for r in suite.classify(df, "votes").collect()}
    margins = {r.id: r for r in suite.classify(df, "margin").collect()}
    chosen = _chosen(suite)
    for i, _, _, f in rows:
        counts, scores = dict.fromkeys(suite.labels, 0), {}
        for t, w in chosen:
            if t.kind == "ovo":
                counts[t.label_1 if w @ f > 0 else t.label_0] += 1
            else:
                scores[t.class_a] = w @ f * (1 if t.label_1 == t.class_a else -1)
        named = max(suite.labels, key=counts.get)  # the first of equals
        assert (votes[i].predicted, votes[i].value) == (named, counts[named])
        assert margins[i].predicted == max(scores, key=scores.get)
        assert margins[i].value == pytest.approx(max(scores.values()))


def test_label_index_ties_go_to_the_smaller_label(spark):
    rows = [("a1", "b", "train", [1.0] * W), ("a2", "a", "train", [2.0] * W),
            ("a3", "b", "test", [1.0] * W), ("a4", "a", "test", [2.0] * W)]
    df = spark.createDataFrame(rows, "id string, label string, split string, features array<double>")
    suite = ClassifierSuite(spark, df, Grid((2,), (1.0,), (0.01,)), width=W, kinds=("ovo",)).fit()
    t = suite.tasks[0]
    assert (t.label_0, t.label_1) == ("a", "b")


def test_untrainable_and_empty_test_tasks(spark):
    rows = [("x1", "p", "train", [1.0] * W), ("x2", "q", "test", [0.0] * W),
            ("x3", "r", "train", [0.5] * W), ("x4", "r", "train", [0.2] * W)]
    df = spark.createDataFrame(rows, "id string, label string, split string, features array<double>")
    suite = ClassifierSuite(spark, df, Grid((2,), (1.0,), (0.01,)), width=W).fit()
    best = {r["task"]: r for r in suite.best().collect()}
    # q has no training rows: its tasks cannot be trained.
    assert best["p_vs._q"]["accuracy"] is None and best["p_vs._q"]["n_test"] == 1
    # p against r has no test rows: trained, but no accuracy.
    assert best["p_vs._r"]["n_test"] == 0 and best["p_vs._r"]["accuracy"] is None
    # q against the rest: the all-zero vector has margin 0 and gets index 0.
    assert best["q_vs._All"]["accuracy"] is None


def test_nested_training_sets_give_the_weights_of_separate_trainings(spark):
    chance = np.random.default_rng(5)
    # Class c has too few rows for the larger sets, and d none to test.
    rows = [(f"{label}{rank}", label, rank, [float(v) for v in chance.random(W) + (np.arange(W) == k)])
            for k, (label, n) in enumerate({"a": 14, "b": 12, "c": 3, "d": 10}.items()) for rank in range(1, n + 1)]
    ranked = spark.createDataFrame(rows, "id string, label string, class_rank long, features array<double>")
    grid = Grid((3, 30), (1.0,), (0.01,))
    nested = NestedSuites(spark, ranked, (8, 2, 5), 10, grid, W).fit()
    assert list(nested.suites) == [2, 5, 8]
    for size, suite in nested.suites.items():
        alone = ClassifierSuite(spark, ranked.selectExpr(
            "id", "label", f"CASE WHEN class_rank <= {size} THEN 'train' WHEN class_rank > 10 THEN 'test' END AS split",
            "features"), grid, width=W).fit()
        expected = {(r.task, r.model_number): r for r in alone.models().collect()}
        got = suite.models().collect()
        assert len(got) == len(expected) == 20
        for r in got:
            assert np.allclose(r.weights, expected[r.task, r.model_number].weights, rtol=1e-9, atol=1e-12)
            assert r.iterations_run == expected[r.task, r.model_number].iterations_run
        assert sorted(map(str, suite.suite_rows().collect())) == sorted(map(str, alone.suite_rows().collect()))
    with pytest.raises(ValueError):
        NestedSuites(spark, ranked, (11,), 10)


def test_only_finished_weights_reach_the_driver(spark, monkeypatch):
    rows = make_rows(np.random.default_rng(11), [10, 10], ["a", "b"])
    df = spark.createDataFrame(rows, "id string, label string, split string, features array<double>")
    fetched, fetch = [], type(df).toArrow
    monkeypatch.setattr(type(df), "toArrow", lambda self: fetched.append(fetch(self)) or fetched[-1])
    suite = ClassifierSuite(spark, df, Grid((4, 12), (1.0,), (0.01,)), width=W)
    suite.fit()
    assert 1 <= len(fetched) <= 2 and all(t.num_rows == suite.plan.n_runs for t in fetched)


@pytest.mark.parametrize("step", [1.0, 0.05])
def test_a_pass_over_the_rows_takes_many_exact_steps(spark, monkeypatch, step):
    rows = make_rows(np.random.default_rng(13), [70, 60, 50], ["a", "b", "c"])
    df = spark.createDataFrame(rows, "id string, label string, split string, features array<double>")
    monkeypatch.setattr(svm, "BLOCK_BYTES", 16 * 8 * W)  # sixteen rows in a block,
    monkeypatch.setattr(svm, "PARTITION_BYTES", 48 * 8 * W)  # three blocks in a partition
    monkeypatch.setattr(svm, "NEAR_ROWS_PER_RUN", 24, raising=False)  # and few rows sent
    passes, make = [], linear_kernels.partial_gradients
    monkeypatch.setattr(linear_kernels, "partial_gradients", lambda *args: passes.append(args) or make(*args))
    suite = ClassifierSuite(spark, df, Grid((7, 60), (step,), (0.01,)), width=W).fit()
    assert 1 < len(passes) < 30
    models = {(r.task, r.num_iter): r for r in suite.models().collect()}
    for t in suite.tasks:
        x, s = _task_data(rows, t.task, t.kind, t.class_a, t.class_b, t.label_1)
        for count in (7, 60):
            w, stop = brute_force(x, s, count, step)
            assert np.allclose(models[t.task, count].weights, w, rtol=1e-9, atol=1e-12)
            assert models[t.task, count].iterations_run == (stop or count)


def test_many_rows_that_cross_the_margin_take_few_passes(spark, monkeypatch):
    rows = make_rows(np.random.default_rng(5), [210, 180, 150], ["a", "b", "c"], noise=2.0)
    df = spark.createDataFrame(rows, "id string, label string, split string, features array<double>")
    monkeypatch.setattr(svm, "BLOCK_BYTES", 16 * 8 * W)
    monkeypatch.setattr(svm, "PARTITION_BYTES", 144 * 8 * W)
    monkeypatch.setattr(svm, "NEAR_ROWS_PER_RUN", 24)
    passes, make = [], linear_kernels.partial_gradients
    monkeypatch.setattr(linear_kernels, "partial_gradients", lambda *args: passes.append(args) or make(*args))
    suite = ClassifierSuite(spark, df, Grid((80,), (0.1,), (0.01,)), width=W, kinds=("ova",)).fit()
    assert len(passes) < 20
    models = {r.task: r.weights for r in suite.models().collect()}
    for t in suite.tasks:
        x, s = _task_data(rows, t.task, t.kind, t.class_a, t.class_b, t.label_1)
        assert np.allclose(models[t.task], brute_force(x, s, 80, 0.1)[0], rtol=1e-9, atol=1e-12)
