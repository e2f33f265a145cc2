"""Reports on delays, airlines, airports and aircraft.

Most reports take physical flights, which are deduplicated across codeshares and repeated polls.
A null delay means unknown, never zero. Window functions run over pre-aggregated data, such as
daily totals per carrier, rather than individual flights.
"""
