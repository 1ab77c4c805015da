"""Gradient-boosted trees with log loss. ``shard_boosting`` trains multiple trees per pass over the data."""

from dataclasses import dataclass
from typing import ClassVar

from claimspark.models.shard_boosting import fit_sharded_boosting
from claimspark.models.training_set import TrainingSet
from claimspark.models.trees import BOOSTED, TreeModel
from claimspark.operators.labels import FRAUD_WEIGHT, positive_weight


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters. The only randomness is the seeded hash that assigns rows to shards."""

    name: ClassVar[str] = BOOSTED
    trees: int = 200
    max_depth: int = 6
    learning_rate: float = 0.1
    fraud_weight: float = FRAUD_WEIGHT

    def fit(self, train: TrainingSet) -> TreeModel:
        """Train the ensemble, fitting each tree to the residuals of the preceding trees."""
        weighted = train.rows.withColumn("weight", positive_weight(self.fraud_weight))
        nodes = fit_sharded_boosting(
            weighted, train.shards, self.trees, self.max_depth, self.learning_rate
        )
        return TreeModel(self.name, train.space, nodes)
