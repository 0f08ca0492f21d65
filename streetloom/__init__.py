"""Build street networks from transit feeds and line layers with Spark."""

import sys

from pyspark import cloudpickle

from streetloom.functions.projection import Projection
from streetloom.plans.catalog import publish_city
from streetloom.plans.feed import feed_to_network, folders_to_networks
from streetloom.plans.layers import convert_layer, lines_to_network, table_to_network
from streetloom.plans.network import Network, NetworkBuild
from streetloom.session import build_session
from streetloom.settings import FEED_SETTINGS, LAYER_SETTINGS, WORLD_SETTINGS, Settings
from streetloom.sources.feed_files import FeedFolders
from streetloom.sources.store import TableStore

# Pickle the Python functions used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "FEED_SETTINGS",
    "LAYER_SETTINGS",
    "WORLD_SETTINGS",
    "FeedFolders",
    "Network",
    "NetworkBuild",
    "Projection",
    "Settings",
    "TableStore",
    "build_session",
    "convert_layer",
    "feed_to_network",
    "folders_to_networks",
    "lines_to_network",
    "publish_city",
    "table_to_network",
]
