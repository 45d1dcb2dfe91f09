"""Test that every module in the package can be imported."""

import importlib
import pkgutil

import helixrisk


def test_every_module_can_be_imported():
    for module in pkgutil.walk_packages(helixrisk.__path__, "helixrisk."):
        if not module.name.endswith("__main__"):
            importlib.import_module(module.name)
