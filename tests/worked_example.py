"""Synthetic dataset of nine purchases and five merchants, small enough to calculate the reports by hand."""

from tests.made_up import make_rows

MERCHANTS = make_rows(
    "merchant_id merchant_name city_id most_recent_sales_range",
    ("m1", "Alpha", 10, "C"),
    ("m1", "Alpha Prime", 20, "A"),
    ("m2", "Beta", 10, "B"),
    ("m2", "Beta Two", 30, "B"),
    ("m3", None, -1, "E"),
    ("m4", "Beta", 10, None),
    ("m5", "Idle", 40, "D"),
)

PURCHASES = make_rows(
    "merchant_id purchase_date purchase_amount category city_id state_id installments",
    ("m1", "2017-01-05 08:10:00", 100.0, "A", 1, 9, 0),
    ("m2", "2017-01-06 08:20:00", 60.0, "A", 1, 9, 1),
    ("m4", "2017-01-07 13:00:00", 40.0, "B", 1, 9, 2),
    ("m3", "2017-01-08 00:00:00", 80.0, None, 1, -1, 3),
    ("m9", "2017-02-01 13:30:00", 50.0, "B", 2, 9, 999),
    (None, "2017-02-02 23:59:59", 20.0, "A", 2, 9, None),
    ("m1", "not a date", -10.0, "C", 2, 9, -1),
    ("m1", "2018-01-01 08:00:00", 0.0, "C", 1, 9, 12),
    ("m2", "2017-01-09 08:30:00", None, "A", 1, 9, 1),
)

_CITY_REPORT_LINES = [
    "Merchant City,Total Merchants,Total Transactions",
    "10,1,3",
    "20,1,3",
    ",1,2",
    "-1,1,1",
]

REPORT_FILES = {
    "question_1": [
        "Month,City,Merchant,Purchase Total,No of sales",
        ",2,Alpha Prime,-10.00,1",
        "Jan 2017,1,Alpha Prime,100.00,1",
        "Jan 2017,1,Beta,100.00,3",
        "Jan 2017,1,m3,80.00,1",
        "Feb 2017,2,m9,50.00,1",
        "Feb 2017,2,,20.00,1",
        "Jan 2018,1,Alpha Prime,0.00,1",
    ],
    "question_2": [
        "Merchant,State ID,Average Amount",
        "m3,-1,80.00",
        "Beta,9,50.00",
        "m9,9,50.00",
        "Alpha Prime,9,30.00",
        ",9,20.00",
    ],
    "question_3": [
        "Product Category,Hour",
        "A,0800",
        "A,2300",
        "B,1300",
        "C,",
        "C,0800",
        "Unknown category,0000",
    ],
    "question_4_popular": [
        "Merchant,Merchant City,Total Transactions",
        "Alpha Prime,20,3",
        "Beta,10,3",
        ",,1",
        "m3,-1,1",
        "m9,,1",
    ],
    "question_4_cities": _CITY_REPORT_LINES,
    "question_4_correlation": [
        "Merchant City,Category,Transaction Count,% of City Total",
        ",A,1,",
        ",B,1,",
        "-1,Unknown category,1,100.00",
        "10,A,2,66.67",
        "10,B,1,33.33",
        "20,C,2,66.67",
        "20,A,1,33.33",
    ],
    "question_5_cities": _CITY_REPORT_LINES,
    "question_5_categories": [
        "Category,Transactions,Total Revenue,Avg Ticket",
        "A,4,180.00,60.00",
        "B,2,90.00,45.00",
        "C,2,-10.00,-5.00",
    ],
    "question_5_months": [
        "Month,Transactions,Total Revenue,Avg Ticket",
        ",1,-10.00,-10.00",
        "Jan 2017,5,280.00,70.00",
        "Feb 2017,2,70.00,35.00",
        "Jan 2018,1,0.00,0.00",
    ],
    "question_5_hours": [
        "Hour,Transactions,Total Revenue,Pct of Total",
        ",1,-10.00,11.11",
        "0,1,80.00,11.11",
        "8,4,160.00,44.44",
        "13,2,90.00,22.22",
        "23,1,20.00,11.11",
    ],
    "question_5_installments_summary": [
        "Payment Type,Transactions,Total Revenue,Avg Ticket,Total Expected Profit,Avg Expected Profit",
        "installment,3,120.00,40.00,-7.00,-2.33",
        "single,4,150.00,50.00,37.50,12.50",
    ],
    "question_5_installments_detail": [
        "Installments,Transactions,Avg Ticket,Cumulative Default %,Avg Expected Profit,Effective Margin %",
        "-1,1,-10.00,-29.70,-2.50,25.00",
        "0,1,100.00,0.00,25.00,25.00",
        "1,2,60.00,22.90,15.00,25.00",
        "2,1,40.00,40.56,1.89,4.72",
        "3,1,80.00,54.17,-8.89,-11.11",
        "12,1,0.00,95.59,0.00,",
    ],
}
