"""A random forest trained with Spark ML and evaluated as a plain SQL expression.

The expression can score array elements in place, without exploding the array into rows.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

# A leaf prediction, or a split (feature, threshold, left, right) where values <= threshold go left.
type Tree = int | tuple[str, float, Tree, Tree]

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\d)")


@dataclass(frozen=True)
class Forest:
    """An ensemble of decision trees that each predict 0 or 1."""

    trees: Sequence[Tree]

    @classmethod
    def fit(
        cls, train_df: DataFrame, num_trees: int, max_depth: int, seed: int
    ) -> "Forest":
        """Train on the binary ``label`` column. All other columns must be numeric features."""
        feature_names = [name for name in train_df.columns if name != "label"]
        features_df = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(train_df)
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            minInstancesPerNode=2,
            featureSubsetStrategy="0.4",
        )
        nodes = _NODE_PATTERN.finditer(
            classifier.setSeed(seed).fit(features_df).toDebugString
        )
        return cls([_parse_tree(nodes, feature_names) for _ in range(num_trees)])

    def vote_sql(self, features_sql: str) -> str:
        """Return SQL for the fraction of trees that predict 1, given SQL for a feature struct."""
        votes = " + ".join(_tree_to_sql(tree, features_sql) for tree in self.trees)
        return f"({votes}) / {len(self.trees)}"


def _parse_tree(nodes: Iterator[re.Match], feature_names: list[str]) -> Tree:
    feature_index, threshold, prediction = next(nodes).groups()
    if prediction:
        return int(prediction)
    return (
        feature_names[int(feature_index)],
        float(threshold),
        _parse_tree(nodes, feature_names),
        _parse_tree(nodes, feature_names),
    )


def _tree_to_sql(tree: Tree, features_sql: str) -> str:
    if isinstance(tree, int):
        return str(tree)
    feature_name, threshold, left, right = tree
    branches = (
        f"{_tree_to_sql(left, features_sql)}, {_tree_to_sql(right, features_sql)}"
    )
    return f"IF({features_sql}.{feature_name} <= {threshold!r}D, {branches})"
