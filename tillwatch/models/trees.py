"""Data structures for boosted-tree models."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame


class Node(NamedTuple):
    """A split or leaf node. ``cover`` is the number of training rows that reached it.

    A row goes left if its value is at most ``threshold`` or is in ``categories``. All other rows
    go right, including nulls and unseen categories.
    """

    node: int
    feature: str | None = None
    threshold: float | None = None
    categories: Sequence[str] | None = None
    left_child: int | None = None
    right_child: int | None = None
    cover: int = 0
    leaf_value: float | None = None

    @property
    def is_leaf(self) -> bool:
        return self.left_child is None


class Tree(NamedTuple):
    """The tree from one boosting round. ``nodes`` is indexed by node ID, with the root at 0."""

    tree_id: int
    boost_round: int
    nodes: Sequence[Node]

    def __reduce__(self) -> tuple:
        """Pickle nodes as plain tuples, which is much faster, as trees are sent with every job."""
        return _tree_from_tuples, (
            self.tree_id,
            self.boost_round,
            list(map(tuple, self.nodes)),
        )


class Booster(NamedTuple):
    """A model trained with ``fold`` held out. A row's margin is the sum of its leaf values."""

    fold: int
    trees: Sequence[Tree]

    def up_to(self, boost_round: int) -> "Booster":
        """Return the booster truncated after ``boost_round``."""
        return Booster(
            self.fold, [tree for tree in self.trees if tree.boost_round <= boost_round]
        )


@dataclass(frozen=True)
class Ensemble:
    """Per-fold boosters whose probabilities are averaged, plus their training metadata.

    ``categories`` lists every training category. It stays a DataFrame as its size is unbounded.
    """

    boosters: Sequence[Booster]
    inputs: Sequence[str] = ()
    categories: DataFrame | None = field(default=None, compare=False)
    threshold: float | None = None

    @property
    def last(self) -> Booster:
        """The booster for the last fold, used by default for explanations."""
        return self.boosters[-1]


def get_used_features(boosters: Sequence[Booster]) -> list[str]:
    """Return the sorted names of the features used in any split of the boosters."""
    nodes = (
        node for booster in boosters for tree in booster.trees for node in tree.nodes
    )
    return sorted({node.feature for node in nodes} - {None})


def _tree_from_tuples(tree_id: int, boost_round: int, nodes: Sequence[tuple]) -> Tree:
    return Tree(tree_id, boost_round, list(map(Node._make, nodes)))
