"""The analyses, as pure DataFrame -> DataFrame functions.

Every function here is lazy: it declares a plan and leaves the physical
strategy to Catalyst and adaptive execution.  Nothing collects fact rows.
"""
