"""Model tests that use small synthetic datasets and manually calculated expected values.

The current date is fixed at Wednesday 14 October 2026. The library's value lists and thresholds are
deliberately not imported, so changing one of them fails a test.
"""
