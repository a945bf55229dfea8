"""A per-example NumPy reference implementation of the classifier, used to verify the Spark jobs."""

from functools import cache

import numpy as np

HEAD_PARAM_NAMES = ("linear1", "bias1", "linear2", "bias2")


@cache
def weights_of(data):
    tensors = data.records(
        "SELECT tensor, list(weights ORDER BY row_no) AS matrix FROM model_weights GROUP BY tensor"
    )
    return {row["tensor"]: np.array(row["matrix"]) for row in tensors}


def first_token(weights, input_ids, mask=None):
    x = weights["token"][input_ids] + weights["position"][: len(input_ids)]
    query = weights["attn_q"] @ x[0]
    unmasked = [
        vector
        for position, vector in enumerate(x)
        if mask is None or mask[position] == 1
    ]
    exp_scores = np.exp(
        [query @ (weights["attn_k"] @ vector) / 8 for vector in unmasked]
    )
    attention_probs = exp_scores / exp_scores.sum()
    hidden = x[0] + sum(
        prob * (weights["attn_v"] @ vector)
        for prob, vector in zip(attention_probs, unmasked)
    )
    return (hidden - hidden.mean()) / np.sqrt(hidden.var() + 1e-12)


@cache
def encoded_examples(data):
    """Return the IDs, feature vectors and labels of the encodable training examples, sorted by ID."""
    rows = data.records(
        """SELECT example_id, labels, input_ids, attention_mask FROM training_examples
           WHERE len(input_ids) = len(attention_mask) AND len(input_ids) <= 512 AND list_contains(attention_mask, 1)
             AND list_min(input_ids) >= 0 AND list_max(input_ids) < 8192
           ORDER BY example_id"""
    )
    features = [
        first_token(weights_of(data), row["input_ids"], row["attention_mask"])
        for row in rows
    ]
    return (
        [row["example_id"] for row in rows],
        np.array(features),
        np.array([row["labels"] for row in rows]),
    )


def logit(weights, vector):
    hidden = np.maximum(weights["linear1"] @ vector + weights["bias1"][0], 0)
    return float(weights["linear2"][0] @ hidden + weights["bias2"][0, 0])


def score(weights, vector):
    return float(1 / (1 + np.exp(-logit(weights, vector))))


def mean_loss(weights, features, labels):
    logits = np.array([logit(weights, vector) for vector in features])
    return float(
        np.mean(
            np.maximum(logits, 0) - logits * labels + np.log1p(np.exp(-np.abs(logits)))
        )
    )


def mean_gradient(weights, features, labels):
    grads = {name: np.zeros_like(weights[name]) for name in HEAD_PARAM_NAMES}
    for vector, label in zip(features, labels):
        pre_activation = weights["linear1"] @ vector + weights["bias1"][0]
        error = score(weights, vector) - label
        hidden_grad = error * weights["linear2"][0] * (pre_activation > 0)
        for name, grad in zip(
            HEAD_PARAM_NAMES,
            (
                np.outer(hidden_grad, vector),
                hidden_grad,
                error * np.maximum(pre_activation, 0),
                error,
            ),
        ):
            grads[name] += grad / len(labels)
    return grads


def adam_steps(weights, batches):
    """Yield the head parameters initially and after each Adam update on a (features, labels) batch."""
    head = {name: weights[name] for name in HEAD_PARAM_NAMES}
    m = dict.fromkeys(HEAD_PARAM_NAMES, 0)
    v = dict.fromkeys(HEAD_PARAM_NAMES, 0)
    yield dict(head)
    for t, (features, labels) in enumerate(batches, start=1):
        for name, g in mean_gradient(head, features, labels).items():
            m[name], v[name] = 0.9 * m[name] + 0.1 * g, 0.999 * v[name] + 0.001 * g**2
            lr = 0.0005 if name.endswith("1") else 0.00001
            head[name] = head[name] - lr * (m[name] / (1 - 0.9**t)) / (
                np.sqrt(v[name] / (1 - 0.999**t)) + 1e-8
            )
        yield dict(head)


def pairwise_auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    return float(np.mean((positives > negatives) + 0.5 * (positives == negatives)))
