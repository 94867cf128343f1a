SELECT min(purchase_date) AS earliest, max(purchase_date) AS latest FROM purchases
