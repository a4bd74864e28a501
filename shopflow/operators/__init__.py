"""DataFrame operators, one module per subject.

logs      decoding, stamping, routing and rejecting raw log messages
activity  startups, first startup per device and day, DAU counts
changes   change-record selection and flattening, user and line dimensions
orders    order decoding, dating, masking, the order table and amounts
alerts    sliding windows, device profiles and the coupon-abuse rule
reports   dashboard totals and hourly series
sales     sale details, keyword search, paging, shares and province sales
"""
