"""Management dashboard metrics and related estimates.

The metrics use the dashboard's own definitions so they can be reconciled with it line by line.
Unlike the marts, they include test deals and define 'won' using a legacy list of stages.
"""
