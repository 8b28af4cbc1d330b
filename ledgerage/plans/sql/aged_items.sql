-- Items of one variant aged as of {as_of} with width {width}, no partner filter.
SELECT i.*,
       CAST(DATE '{as_of}' - i.item_date AS INTEGER) AS days,
       CAST(CASE WHEN DATE '{as_of}' - i.item_date < 0 THEN i.residual ELSE 0 END AS DECIMAL(38,2)) AS intv0,
       CAST(CASE WHEN DATE '{as_of}' - i.item_date BETWEEN 0 AND {width} THEN i.residual ELSE 0 END AS DECIMAL(38,2)) AS intv1,
       CAST(CASE WHEN DATE '{as_of}' - i.item_date > {width} AND DATE '{as_of}' - i.item_date <= 2 * {width} THEN i.residual ELSE 0 END AS DECIMAL(38,2)) AS intv2,
       CAST(CASE WHEN DATE '{as_of}' - i.item_date > 2 * {width} AND DATE '{as_of}' - i.item_date <= 3 * {width} THEN i.residual ELSE 0 END AS DECIMAL(38,2)) AS intv3,
       CAST(CASE WHEN DATE '{as_of}' - i.item_date > 3 * {width} AND DATE '{as_of}' - i.item_date <= 4 * {width} THEN i.residual ELSE 0 END AS DECIMAL(38,2)) AS intv4,
       CAST(CASE WHEN DATE '{as_of}' - i.item_date > 4 * {width} THEN i.residual ELSE 0 END AS DECIMAL(38,2)) AS intv5,
       CAST(i.residual AS DECIMAL(38,2)) AS balance
FROM ({items}) i
