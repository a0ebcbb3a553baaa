"""Default learners and search budget for the training queries.

The queries train on all rows and sample depth, learning rate and other hyperparameters from each
model family's search space. Only the trial and tree counts are lower than in the full jobs,
because MLlib makes a pass over the data for every level of every tree.
"""

from foldwright.learning.boosting import BoostedTrees
from foldwright.learning.learners import Logistic, RandomForest
from foldwright.learning.search import Budget

BOOSTED_TREES = BoostedTrees(trees=12, max_depth=4, learning_rate=0.3)
FOREST = RandomForest(trees=50, max_depth=5, min_leaf_rows=5)
EXACT_LOGISTIC = Logistic(tolerance=1e-10)

# With 16 trees, model families that use early stopping stop after 4 trees without improvement.
SEARCH_BUDGET = Budget(trials=2, max_trees=16)
