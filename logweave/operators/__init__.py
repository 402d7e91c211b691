"""DataFrame-to-DataFrame jobs over bus records and the tables built from them.

``envelopes``, ``audit``, ``service``, ``metrics`` and ``yarn`` build typed
tables; ``validation`` sets malformed records aside; ``records`` handles
copies, resent values and offset coverage; ``audit_analysis``,
``service_analysis`` and ``metric_analysis`` build the reports;
``sequence`` holds the ordered scans that stay balanced under hot keys.
"""
