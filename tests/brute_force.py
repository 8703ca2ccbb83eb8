"""Row-by-row reference implementations of the library's logic in plain Python."""

import math

from coopwatch.operators.forest import Model
from tests.samples import Reading


def without_nan(reading: Reading) -> Reading:
    return Reading(*(None if value != value else value for value in reading))


def is_valid(reading: Reading) -> bool:
    _, _, hora, temperatura, humedad, _, *gases = without_nan(reading)
    if None in (hora, temperatura, humedad, *gases):
        return False
    return 15 <= temperatura <= 45 and 0 <= humedad <= 100 and min(gases) >= 0


def series_features(
    readings: list[Reading], first_delta: float = math.nan
) -> list[tuple]:
    """Compute feature rows for one time series, dropping rows with non-finite features and keeping duplicates."""
    valid = filter(is_valid, readings)
    series = sorted(
        (r.hora, r.id_lectura, r.modulo, r.temperatura, r.humedad, r.co, r.co2, r.nh3)
        for r in valid
    )
    rows = []
    for index, (hora, id_lectura, modulo, *sensors) in enumerate(series):
        averages, deltas = [], []
        for column in (3, 6):
            window = [row[column] for row in series[max(index - 4, 0) : index + 1]]
            finite_values = [value for value in window if math.isfinite(value)]
            averages.append(
                sum(finite_values) / len(finite_values) if finite_values else math.nan
            )
            deltas.append(window[-1] - window[-2] if index else first_delta)
        features = (*sensors, *averages, *deltas, hora.hour, sensors[0] * sensors[1])
        if all(map(math.isfinite, features)):
            rows.append((id_lectura, modulo, hora, *features))
    return rows


def history_features(readings: list[Reading]) -> list[tuple]:
    return series_features(list(set(map(without_nan, readings))))


def polled_features(
    readings: list[Reading], ids_per_cycle: int, cursor: float = -math.inf
) -> list[tuple]:
    """Compute features for ids above ``cursor`` in batches of ``ids_per_cycle``, with a 50-id lookback."""
    by_id = {}
    for reading in readings:
        by_id.setdefault(reading.id_lectura, []).append(reading)
    ids = sorted(by_id)
    rows = []
    for start in range(
        sum(row_id <= cursor for row_id in ids), len(ids), ids_per_cycle
    ):
        batch = [
            reading
            for row_id in ids[max(start - 50, 0) : start + ids_per_cycle]
            for reading in by_id[row_id]
        ]
        rows += [
            row
            for row in series_features(batch, first_delta=0.0)
            if row[0] >= ids[start]
        ]
    return rows


def live_features(readings: list[Reading]) -> list[tuple]:
    return polled_features(readings, ids_per_cycle=1)


def per_module(feature_fn, readings: list[Reading]) -> list[tuple]:
    modules = {reading.modulo for reading in readings}
    return [
        row
        for module in modules
        for row in feature_fn([r for r in readings if r.modulo == module])
    ]


def average_path_length(n_rows: int) -> float:
    return (
        n_rows - 1
        if n_rows <= 2
        else 2 * (math.log(n_rows - 1) + 0.5772156649) - 2 * (n_rows - 1) / n_rows
    )


def raw_scores(nodes: dict, max_samples: int, points: list) -> list[float]:
    columns = (
        list(nodes[name])
        for name in ("tree_no", "node_no", "feature_no", "threshold", "n_rows")
    )
    node_lookup = {(int(tree), int(node)): rest for tree, node, *rest in zip(*columns)}
    trees = {tree for tree, _ in node_lookup}

    def path_length(point, tree: int, node: int = 1) -> float:
        feature, threshold, n_rows = node_lookup[tree, node]
        if feature == -1:
            return node.bit_length() - 1 + average_path_length(int(n_rows))
        return path_length(
            point, tree, 2 * node if point[feature] <= threshold else 2 * node + 1
        )

    means = (
        sum(path_length(point, tree) for tree in trees) / len(trees) for point in points
    )
    return [
        -(2 ** (-mean / average_path_length(max_samples))) if max_samples > 1 else -0.5
        for mean in means
    ]


def anomaly_scores(model: Model, feature_rows: list[tuple]) -> list[float]:
    scaler = model.scaler
    points = [
        [(x - mean) / std for x, mean, std in zip(row[3:], scaler.mean, scaler.std)]
        for row in feature_rows
    ]
    return [
        raw - model.score_offset
        for raw in raw_scores(model.forest.nodes, model.forest.max_samples, points)
    ]
