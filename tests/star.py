"""The star recomputed row by row in Python, as tables for reference SQL.

Written from the documented rules, not from the models: plain loops over dicts.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq

_AT = pa.timestamp("us", "UTC")
SCHEMAS = {
    "fact_sales": [("SalesKey", pa.int64()), ("DateKey", pa.int32()), ("ProductKey", pa.int64()),
                   ("CustomerKey", pa.int64()), ("TerritoryKey", pa.int64()), ("OrderNumber", pa.string()),
                   ("OrderLineItem", pa.int64()), ("OrderQuantity", pa.int64()), ("UnitPrice", pa.float64()),
                   ("ProductStandardCost", pa.float64()), ("SalesAmount", pa.float64()), ("TotalCost", pa.float64()),
                   ("ProfitAmount", pa.float64()), ("DiscountAmount", pa.float64()), ("TaxAmount", pa.float64()),
                   ("Freight", pa.float64()), ("NetSalesAmount", pa.float64()), ("ProfitMarginPercent", pa.float64()),
                   ("OrderDate", pa.string()), ("LoadedAt", _AT)],
    "dim_date": [("DateKey", pa.int32()), ("Date", pa.date32()), ("Year", pa.int32()), ("Quarter", pa.int32()),
                 ("Month", pa.int32()), ("MonthName", pa.string())],
    "dim_product": [("ProductKey", pa.int64()), ("ProductName", pa.string()), ("Color", pa.string()),
                    ("Size", pa.string()), ("ProductPrice", pa.float64()), ("ProductCost", pa.float64()),
                    ("ProductSubcategoryKey", pa.int64()), ("ProductSubcategoryName", pa.string()),
                    ("ProductCategoryKey", pa.int64()), ("ProductCategoryName", pa.string())],
    "dim_customer": [("CustomerKey", pa.int64()), ("FullName", pa.string()), ("FirstName", pa.string()),
                     ("LastName", pa.string()), ("EmailAddress", pa.string()), ("BirthDate", pa.date32()),
                     ("Age", pa.int32()), ("MaritalStatus", pa.string()), ("MaritalStatusDesc", pa.string()),
                     ("Gender", pa.string()), ("GenderDesc", pa.string()), ("Education", pa.string()),
                     ("Occupation", pa.string()), ("HomeOwner", pa.string()), ("City", pa.string())],
    "dim_territory": [("TerritoryKey", pa.int64()), ("Continent", pa.string()), ("Country", pa.string()),
                      ("Region", pa.string()), ("GeographyPath", pa.string())],
}


def _day(text, pattern=r"(\d{4})-(\d\d)-(\d\d)", order=(0, 1, 2)):
    found = re.fullmatch(pattern, text or "")
    try:
        return dt.date(*(int(found.group(i + 1)) for i in order)) if found else None
    except ValueError:
        return None


def _key_of(day):
    return day.year * 10_000 + day.month * 100 + day.day


def _sale(line):
    names = [line[c] for c in ("OrderDate", "ProductKey", "CustomerKey", "TerritoryKey", "OrderNumber")]
    digest = hashlib.md5("\x1f".join(map(str, names)).encode()).digest()[:8]
    units, price = line["OrderQuantity"] or 0, line["UnitPrice"] or 0.0
    sales, cost = units * price, units * (line["ProductStandardCost"] or 0.0)
    out = {k: line[k] for k in ("ProductKey", "CustomerKey", "TerritoryKey", "OrderNumber", "OrderLineItem",
                                "OrderDate", "LoadedAt")}
    out |= {k: line[k] or 0.0 for k in ("ProductStandardCost", "DiscountAmount", "TaxAmount", "Freight")}
    return out | {
        "SalesKey": None if None in names else int.from_bytes(digest, "big", signed=True),
        "DateKey": _key_of(_day(line["OrderDate"])), "OrderQuantity": units, "UnitPrice": price,
        "SalesAmount": sales, "TotalCost": cost, "ProfitAmount": sales - cost,
        "NetSalesAmount": sales - out["DiscountAmount"],
        "ProfitMarginPercent": (sales - cost) / sales * 100 if sales > 0 else 0.0}


def _customer(row, year):
    born = _day(row["BirthDate"])
    gender = "U" if row["Gender"] is None else row["Gender"]
    married = "U" if row["MaritalStatus"] is None else row["MaritalStatus"]
    names = (row["FirstName"], row["LastName"])
    title = f"{row['Prefix']} " if row["Prefix"] else ""
    known = lambda c: "Unknown" if row[c] is None else row[c]
    return {"CustomerKey": row["CustomerKey"], "FullName": None if None in names else title + " ".join(names),
            "FirstName": names[0], "LastName": names[1],
            "EmailAddress": "" if row["EmailAddress"] is None else row["EmailAddress"],
            "BirthDate": born or dt.date(1900, 1, 1),
            "Age": year - born.year if born and born != dt.date(1900, 1, 1) else None,
            "MaritalStatus": married, "MaritalStatusDesc": {"M": "Married", "S": "Single"}.get(married, "Unknown"),
            "Gender": gender, "GenderDesc": {"M": "Male", "F": "Female"}.get(gender, "Unknown"),
            "Education": known("EducationLevel"), "Occupation": known("Occupation"), "HomeOwner": known("HomeOwner"),
            "City": row["City"]}


@functools.lru_cache(maxsize=4)
def star_tables(source_dir: str, year: int = 2025) -> dict[str, pa.Table]:
    """The five star tables of a folder, without load times; ages as of ``year``."""
    read = lambda name: pq.read_table(os.path.join(source_dir, f"{name}.parquet")).to_pylist()
    rows = {"fact_sales": [_sale(line) for line in read("order_lines")
                           if None not in (line["OrderDate"], line["ProductKey"], line["CustomerKey"])]}
    days = {_day(r["Date"]) or _day(r["Date"], r"(\d\d?)/(\d\d?)/(\d{4})", (2, 0, 1)) for r in read("calendar_days")}
    rows["dim_date"] = [{"DateKey": _key_of(d), "Date": d, "Year": d.year, "Quarter": (d.month + 2) // 3,
                         "Month": d.month, "MonthName": d.strftime("%B")} for d in days if d]
    groups = {r["ProductCategoryKey"]: r["CategoryName"] for r in read("product_categories")}
    kinds = {r["ProductSubcategoryKey"]: r for r in read("product_subcategories")}
    rows["dim_product"] = []
    for p in read("product_master"):
        kind = kinds.get(p["ProductSubcategoryKey"], {})
        group = kind.get("ProductCategoryKey")
        rows["dim_product"].append({
            "ProductKey": p["ProductKey"], "ProductName": p["ProductName"],
            "Color": "N/A" if p["ProductColor"] is None else p["ProductColor"],
            "Size": "N/A" if p["ProductSize"] is None else p["ProductSize"], "ProductPrice": p["ProductPrice"],
            "ProductCost": p["ProductCost"], "ProductSubcategoryKey": kind.get("ProductSubcategoryKey", -1),
            "ProductSubcategoryName": kind.get("SubcategoryName") or "Unknown",
            "ProductCategoryKey": group if group in groups else -1, "ProductCategoryName": groups.get(group) or "Unknown"})
    rows["dim_customer"] = [_customer(r, year) for r in read("customer_master")]
    rows["dim_territory"] = []
    for t in read("territories"):
        place = {level: t[level] or "Unknown" for level in ("Continent", "Country", "Region")}
        rows["dim_territory"].append({"TerritoryKey": t["SalesTerritoryKey"], **place,
                                      "GeographyPath": " > ".join(place.values())})
    return {name: pa.Table.from_pylist(rows[name], schema=pa.schema(schema)) for name, schema in SCHEMAS.items()}
