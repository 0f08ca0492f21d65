from __future__ import annotations

import numpy as np

from streetloom.llm import noisy_or


def test_elastic_net_spreads_weight_across_correlated_features():
    instances = [[0, 1]] * 40 + [[0]] * 20 + [[2]] * 200
    instance_ids = np.repeat(np.arange(len(instances)), list(map(len, instances)))
    bags = noisy_or.Bags(
        np.concatenate(instances), instance_ids, np.arange(260), np.arange(260) < 60
    )
    lasso_weights, _ = noisy_or.fit(bags, 3, lasso=0.7, ridge=0)
    elastic_net_weights, _ = noisy_or.fit(bags, 3, lasso=0.1, ridge=0.4)
    assert elastic_net_weights[1] > 2 * lasso_weights[1]
    assert elastic_net_weights[2] == 0
