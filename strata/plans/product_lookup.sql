-- Person document and product label from the product extract.
SELECT cpfcgc_pes AS COD_RA_PEP, PROD || '-' || FLAG_CONTRATO AS DSC_PROD_PEP FROM product_raw
