"""Column expressions shared by the models: time handling, parsing, money."""

from gridledger.functions.columns import *
